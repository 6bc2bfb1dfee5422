"""How often a search cuts the stored text into tokens."""

import pytest

from acervo.operators import search as S
from tests.corpus import small_corpus


@pytest.mark.parametrize("query", [
    S.term("dano"), S.all_of("dano", "moral"), (S.any_of("dano", "moral") & S.term("recurso")) - S.term("material"),
    S.phrase("dano moral"), S.near("dano", "moral", distance=5), S.near("dano moral", "recurso", "civil", distance=9)])
def test_text_is_tokenized_once(spark, query):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    hits = S.matches(small_corpus(spark), query, klass="REsp")
    plan = hits._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == len(S.INDEXED_FIELDS)
