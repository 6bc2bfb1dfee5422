import pytest

from acervo.plans import catalog_jobs as KJ
from acervo.plans import corpus_jobs as CJ
from acervo.plans import filter_jobs as FJ
from acervo.plans import record_jobs as RJ
from tests.oracle import assert_same

CASES = [
    (CJ.corpus_count, CJ.CORPUS_COUNT_SQL),
    (CJ.corpus_by_body, CJ.CORPUS_BY_BODY_SQL),
    (CJ.corpus_by_class, CJ.CORPUS_BY_CLASS_SQL),
    (CJ.sync_status, CJ.SYNC_STATUS_SQL),
    (CJ.corpus_info, CJ.CORPUS_INFO_SQL),
    (FJ.filter_judge, FJ.FILTER_JUDGE_SQL),
    (FJ.filter_class, FJ.FILTER_CLASS_SQL),
    (FJ.filter_since, FJ.FILTER_SINCE_SQL),
    (FJ.filter_combined, FJ.FILTER_COMBINED_SQL),
    (RJ.lookup_by_id, RJ.LOOKUP_BY_ID_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


CATALOG_CASES = [
    (KJ.catalog_scan, KJ.CATALOG_SCAN_SQL),
    (KJ.dataset_select, KJ.DATASET_SELECT_SQL),
    (KJ.resource_filter, KJ.RESOURCE_FILTER_SQL),
    (KJ.pending_resources, KJ.PENDING_RESOURCES_SQL),
    (KJ.ledger_reset, KJ.LEDGER_RESET_SQL),
]


@pytest.mark.parametrize("job,sql", CATALOG_CASES, ids=[c[0].__name__ for c in CATALOG_CASES])
def test_catalog_against_reference_sql(spark, sf_small, odd_dir, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_unknown_dataset_fails(spark, sf_small):
    with pytest.raises(ValueError):
        KJ.dataset_select(spark, sf_small, "decisoes-Quarta-turma")


def test_ledger_reset_without_dataset_is_empty(spark, sf_small):
    assert KJ.ledger_reset(spark, sf_small, None).count() == 0
