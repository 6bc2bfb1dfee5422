"""Positional index tables derived from the stored decisions.

* ``token_rows``      - (id, field, pos, term): one row per token occurrence.
* ``postings``        - (term, id, field, positions): ascending positions of a
  term in one field of one decision.  Each decision is one input row, so its
  postings are complete in the task that reads it.
* ``postings_by_term`` - the same rows ordered by term, so Parquet min/max
  statistics let a reader skip files and row groups that cannot hold a searched
  term.  A task hands on the entries of a term from many decisions as one row, and
  only these rows are shuffled and sorted.
* ``postings_by_task`` - the same rows ordered by term within each task, so every file has its own
  order and a reader skips the pages of each that cannot hold a searched term.  Nothing is shuffled.
* ``doc_lengths``     - (id, dl): tokens over the six fields; no shuffle.
* ``term_stats``      - (term, df): decisions containing the term.  Each
  decision contributes its distinct terms and the count is partially
  aggregated map-side, so a term found in most decisions is not a hot key.
* ``corpus_stats``    - one row (n, avgdl).

``acervo.operators.kept_index`` keeps postings in step with an ingest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.functions.text import tokens
from acervo.schema import INDEXED_FIELDS
from acervo.session import stored, with_small_batches

# Tokens of the decisions whose entries are grouped at a time; they take some 100 MB.
GROUPED_TOKENS = 2_000_000
_FIELDS = sorted(INDEXED_FIELDS)
# An entry's first position stands apart from the others: most entries have no other, and a null takes next to no room.
_BLOCK = "term string, first_id string, ids array<string>, fields array<tinyint>, first array<int>, others array<array<int>>"


def _field_tokens(decisions: DataFrame) -> DataFrame:
    """(id, field, toks) - one row per decision and searchable field."""
    per_field = F.array(*[F.struct(F.lit(f).alias("field"), tokens(F.col(f)).alias("toks"))
                          for f in INDEXED_FIELDS])
    base = decisions.select("id", *INDEXED_FIELDS)
    return base.select("id", F.inline(per_field))


def token_rows(decisions: DataFrame) -> DataFrame:
    """One row per token occurrence: id, field, pos (from 0 per field), term."""
    return _field_tokens(decisions).select("id", "field", F.posexplode("toks").alias("pos", "term")).select(
        "id", "field", F.col("pos").cast("int").alias("pos"), "term")


def _by_term(decisions: pa.Table) -> pa.RecordBatch:
    """One row per term of some decisions: its entries as parallel lists, in the order of id and field."""
    decisions = decisions.sort_by("id").combine_chunks()
    terms, rows, fields, positions = [], [], [], []
    for at, field in enumerate(_FIELDS):
        lists = decisions[field].combine_chunks()
        counts = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        terms.append(lists.flatten())
        rows.append(np.repeat(np.arange(len(counts)), counts))
        fields.append(np.full(len(terms[-1]), at, np.int8))
        positions.append(np.arange(len(terms[-1])) - np.repeat(np.cumsum(counts) - counts, counts))
    coded = pa.concat_arrays(terms).dictionary_encode()
    code, row, field = coded.indices.to_numpy(), np.concatenate(rows), np.concatenate(fields)
    # The stable sort leaves the positions of an entry ascending.
    entry = (code.astype(np.int64) * len(decisions) + row) * len(_FIELDS) + field
    order = np.argsort(entry, kind="stable")
    starts = np.flatnonzero(np.diff(entry[order], prepend=-1))
    first = order[starts]
    blocks = np.flatnonzero(np.diff(code[first], prepend=-1))
    ids = decisions["id"].combine_chunks()
    position = np.concatenate(positions)[order]
    more = np.diff(starts, append=len(order)) - 1
    others = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(more)]), pa.int32()),
                                      pa.array(np.delete(position, starts), pa.int32()), mask=pa.array(more == 0))

    def lists_of(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(blocks, len(values)), pa.int32()), values)

    return pa.RecordBatch.from_arrays(
        [coded.dictionary.take(pa.array(code[first[blocks]])), ids.take(pa.array(row[first[blocks]])),
         lists_of(ids.take(pa.array(row[first]))), lists_of(pa.array(field[first])),
         lists_of(pa.array(position[starts], pa.int32())), lists_of(others)],
        ["term", "first_id", "ids", "fields", "first", "others"])


def _term_blocks(decisions: DataFrame) -> DataFrame:
    """The postings of many decisions at a time, packed into one row per term."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += sum(pc.sum(pc.list_value_length(batch[f])).as_py() or 0 for f in _FIELDS)
            if size >= GROUPED_TOKENS:
                yield _by_term(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield _by_term(pa.Table.from_batches(held))

    return with_small_batches(decisions).select("id", *[tokens(F.col(f)).alias(f) for f in _FIELDS]).mapInArrow(pack, _BLOCK)


def _unpacked(blocks: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(f) for f in _FIELDS])
    positions = F.concat(F.array("first"), F.coalesce("others", F.array().cast("array<int>")))
    return blocks.select("term", F.inline(F.arrays_zip("ids", "fields", "first", "others"))).select(
        "term", F.col("ids").alias("id"), F.get(names, F.col("fields")).alias("field"), positions.alias("positions"))


def postings(decisions: DataFrame) -> DataFrame:
    """(term, id, field, positions) with ascending positions, one row per occurrence group."""
    return _unpacked(_term_blocks(decisions))


def postings_by_term(decisions: DataFrame) -> DataFrame:
    """The postings laid out for storage: range partitioned and sorted by term."""
    blocks = _term_blocks(decisions).repartitionByRange("term", "first_id")
    return _unpacked(blocks.sortWithinPartitions("term", "first_id"))


def postings_by_task(decisions: DataFrame) -> DataFrame:
    """The postings laid out for storage without a shuffle: every task's decisions sorted by term."""
    return _unpacked(_term_blocks(decisions).sortWithinPartitions("term", "first_id"))


def ordered_by_term(postings_df: DataFrame) -> DataFrame:
    """Postings laid out for storage: range partitioned and sorted by (term, id, field)."""
    return postings_df.orderBy("term", "id", "field")


def doc_lengths(decisions: DataFrame) -> DataFrame:
    """(id, dl): token count over the six fields, 0 for decisions without text."""
    lengths = [F.size(tokens(F.col(f))) for f in INDEXED_FIELDS]
    total = lengths[0]
    for c in lengths[1:]:
        total = total + c
    return decisions.select("id", total.cast("long").alias("dl"))


def term_stats(decisions: DataFrame) -> DataFrame:
    """(term, df): number of decisions holding the term in any searchable field."""
    all_tokens = F.array_distinct(F.flatten(F.array(*[tokens(F.col(f)) for f in INDEXED_FIELDS])))
    distinct_terms = decisions.select(F.explode(all_tokens).alias("term"))
    return distinct_terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def corpus_stats(lengths: DataFrame) -> DataFrame:
    """One row: n = decisions, avgdl = mean length (empty decisions included)."""
    return lengths.agg(F.count(F.lit(1)).alias("n"), F.avg("dl").alias("avgdl"))


def term_statistics(decisions: DataFrame) -> DataFrame:
    """(term, df, n_docs, avgdl): document frequencies with the corpus figures on every row.

    Each decision also counts once under a null term, whose row then holds the size of the corpus and
    the sum of its lengths.  So the text is read and cut into tokens once.
    """
    arrays = decisions.select(F.flatten(F.array(*[tokens(F.col(f)) for f in INDEXED_FIELDS])).alias("tokens"))
    entries = arrays.select(F.size("tokens").cast("long").alias("dl"),
                            F.explode(F.concat(F.array_distinct("tokens"), F.array(F.lit(None).cast("string")))).alias("term"))
    counts = stored(entries.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("dl").alias("dl")), "terms")
    corpus = counts.where("term IS NULL").first()
    n_docs, total = (corpus["df"], corpus["dl"]) if corpus else (0, 0)
    return counts.where("term IS NOT NULL").select("term", "df", F.lit(n_docs).cast("long").alias("n_docs"),
                                                   F.lit(total / max(n_docs, 1)).cast("double").alias("avgdl"))


def term_stats_from_postings(postings_df: DataFrame) -> DataFrame:
    """(term, df) from postings: (term, id) pairs are distinct per field, so count distinct ids."""
    per_doc = postings_df.select("term", "id").distinct()
    return per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


# Metadata kept next to each document length so searches can filter and facet
# without reading the stored text.
DOC_INFO_COLUMNS = ("orgao_julgador", "sigla_classe", "ministro_relator", "data_decisao")


def doc_info(decisions: DataFrame) -> DataFrame:
    """(id, dl, orgao_julgador, sigla_classe, ministro_relator, data_decisao)."""
    lengths = [F.size(tokens(F.col(f))) for f in INDEXED_FIELDS]
    total = lengths[0]
    for c in lengths[1:]:
        total = total + c
    return decisions.select("id", total.cast("long").alias("dl"), *DOC_INFO_COLUMNS)


def write_index(postings_df: DataFrame, lengths: DataFrame, out_dir: str,
                info: DataFrame | None = None) -> dict[str, str]:
    """Write postings (ordered by term), document lengths, term and corpus statistics under ``out_dir``;
    with ``info`` also the per-document search metadata (ordered by id)."""
    return _write_tables(ordered_by_term(postings_df), lengths, out_dir, info, term_stats_from_postings)


def index_decisions(decisions: DataFrame, out_dir: str, with_info: bool = False) -> dict[str, str]:
    """The tables of ``write_index``, made from the text of decisions.

    Terms are counted in the text, where a task adds up its decisions, so no (term, id) pairs are shuffled.
    """
    return _write_tables(postings_by_term(decisions), doc_lengths(decisions), out_dir,
                         doc_info(decisions) if with_info else None, lambda _: term_stats(decisions))


def _write_tables(postings_df, lengths, out_dir, info, count_terms) -> dict[str, str]:
    paths = {name: f"{out_dir}/{name}" for name in ("postings", "doc_lengths", "term_stats", "corpus_stats",
                                                      "doc_info")}
    postings_df.write.parquet(paths["postings"])
    lengths.write.parquet(paths["doc_lengths"])
    if info is not None:
        info.orderBy("id").write.parquet(paths["doc_info"])
    spark = postings_df.sparkSession
    count_terms(spark.read.parquet(paths["postings"])).orderBy("term").write.parquet(paths["term_stats"])
    corpus_stats(spark.read.parquet(paths["doc_lengths"])).write.parquet(paths["corpus_stats"])
    return paths
