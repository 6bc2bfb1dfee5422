"""Reference SQL for the search jobs, as stated over the raw table.

These statements tokenize with ``strip_accents(lower(x))`` and
``regexp_extract_all(..., '[\\p{L}\\p{N}]+')`` and compute matches, BM25 ranks
and facets directly, without any of the library's operators.  The test suite
runs them with DuckDB over the same tables and compares the results.
"""

_TOKENS = r"""
WITH fields AS (
  SELECT id, 'ementa' AS field, ementa AS txt FROM acordaos
  UNION ALL SELECT id, 'decisao', decisao FROM acordaos
  UNION ALL SELECT id, 'notas', notas FROM acordaos
  UNION ALL SELECT id, 'informacoes_complementares', informacoes_complementares FROM acordaos
  UNION ALL SELECT id, 'termos_auxiliares', termos_auxiliares FROM acordaos
  UNION ALL SELECT id, 'tese_juridica', tese_juridica FROM acordaos
),
arrays AS (
  SELECT id, field, regexp_extract_all(strip_accents(lower(txt)), '[\p{L}\p{N}]+') AS arr FROM fields
),
toks AS (
  SELECT id, field, unnest(arr) AS term, generate_subscripts(arr, 1) - 1 AS pos FROM arrays
),
lengths AS (
  SELECT a.id, coalesce(sum(len(arr)), 0) AS dl FROM acordaos a LEFT JOIN arrays r ON r.id = a.id GROUP BY a.id
),
corpus AS (SELECT count(*) AS n_docs, avg(dl) AS avgdl FROM lengths)
"""

# BM25 of a set of units given as (unit, id, f) rows in a CTE named ``freq``.
_BM25 = """
, df AS (SELECT unit, count(DISTINCT id) AS n FROM freq WHERE f > 0 GROUP BY unit),
scored AS (
  SELECT freq.id, -sum(
      (CASE WHEN ln((c.n_docs - df.n + 0.5) / (df.n + 0.5)) <= 0 THEN 1e-6
            ELSE ln((c.n_docs - df.n + 0.5) / (df.n + 0.5)) END)
      * freq.f * 2.2 / (freq.f + 1.2 * (0.25 + 0.75 * l.dl / c.avgdl))) AS rank
  FROM freq JOIN df USING (unit) JOIN lengths l USING (id) CROSS JOIN corpus c
  WHERE freq.f > 0
  GROUP BY freq.id
)
"""

_DANO_MORAL = """
, freq AS (SELECT term AS unit, id, count(*) AS f FROM toks WHERE term IN ('dano', 'moral') GROUP BY term, id),
hits AS (SELECT id FROM freq GROUP BY id HAVING count(*) = 2)
"""

MATCH_AND_SQL = _TOKENS + _DANO_MORAL + "SELECT id FROM hits"

MATCH_TERM_SQL = _TOKENS + "SELECT DISTINCT id FROM toks WHERE term = 'acao'"

MATCH_OR_SQL = _TOKENS + "SELECT DISTINCT id FROM toks WHERE term IN ('dano', 'lucro')"

MATCH_NOT_SQL = _TOKENS + """
SELECT DISTINCT id FROM toks WHERE term = 'dano'
EXCEPT SELECT DISTINCT id FROM toks WHERE term = 'material'
"""

MATCH_NESTED_SQL = _TOKENS + """
SELECT DISTINCT id FROM toks WHERE term IN ('dano', 'lucro')
EXCEPT SELECT DISTINCT id FROM toks WHERE term = 'moral'
"""

MATCH_PREFIX_SQL = _TOKENS + "SELECT DISTINCT id FROM toks WHERE starts_with(term, 'consumi')"

MATCH_FIELDS_SQL = _TOKENS + "SELECT DISTINCT id FROM toks WHERE term = 'moral' AND field = 'ementa'"

MATCH_INITIAL_SQL = _TOKENS + "SELECT DISTINCT id FROM toks WHERE term = 'dano' AND pos = 0"

MATCH_PHRASE_SQL = _TOKENS + """
SELECT DISTINCT a.id FROM toks a JOIN toks b ON a.id = b.id AND a.field = b.field AND b.pos = a.pos + 1
WHERE a.term = 'dano' AND b.term = 'moral'
"""

MATCH_NEAR_SQL = _TOKENS + """
SELECT DISTINCT a.id FROM toks a JOIN toks b ON a.id = b.id AND a.field = b.field
WHERE a.term = 'civil' AND b.term = 'dano' AND abs(a.pos - b.pos) - 1 <= 3
"""

JOIN_HITS_SQL = _TOKENS + _DANO_MORAL + "SELECT a.* FROM acordaos a JOIN hits USING (id)"

BM25_SCORE_SQL = _TOKENS + _DANO_MORAL + _BM25 + "SELECT id, rank FROM scored JOIN hits USING (id)"

BM25_FIELD_SCORE_SQL = _TOKENS + """
, freq AS (SELECT 'moral' AS unit, id, count(*) AS f FROM toks WHERE term = 'moral' AND field = 'ementa' GROUP BY id)
""" + _BM25 + "SELECT id, rank FROM scored"

BM25_PHRASE_SCORE_SQL = _TOKENS + """
, phrase AS (
  SELECT a.id, count(*) AS f FROM toks a JOIN toks b ON a.id = b.id AND a.field = b.field AND b.pos = a.pos + 1
  WHERE a.term = 'dano' AND b.term = 'moral' GROUP BY a.id
),
pre AS (SELECT id, count(*) AS f FROM toks WHERE starts_with(term, 'consumi') GROUP BY id),
freq AS (SELECT 'phrase' AS unit, id, f FROM phrase UNION ALL SELECT 'prefix', id, f FROM pre)
""" + _BM25 + "SELECT id, rank FROM scored"

SEARCH_BY_RELEVANCE_SQL = _TOKENS + _DANO_MORAL + _BM25 + """
SELECT a.*, s.rank FROM acordaos a JOIN hits USING (id) JOIN scored s USING (id)
ORDER BY round(s.rank, 9), a.id LIMIT 20
"""

_ASCII = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

FILTERED_RELEVANCE_SEARCH_SQL = _TOKENS + _DANO_MORAL + _BM25 + f"""
SELECT a.*, s.rank FROM acordaos a JOIN hits USING (id) JOIN scored s USING (id)
WHERE translate(a.sigla_classe, {_ASCII}) LIKE '%resp%' AND a.data_decisao >= '20230101'
ORDER BY round(s.rank, 9), a.id LIMIT 20
"""

SEARCH_BY_DATE_SQL = _TOKENS + _DANO_MORAL + _BM25 + """
SELECT a.*, s.rank FROM acordaos a JOIN hits USING (id) JOIN scored s USING (id)
ORDER BY a.data_decisao DESC NULLS LAST, a.id LIMIT 20
"""

RESULT_LISTING_SQL = _TOKENS + _DANO_MORAL + """
SELECT CAST(row_number() OVER (ORDER BY a.data_decisao DESC NULLS LAST, a.id) AS INTEGER) AS position,
       a.id, a.sigla_classe, a.ministro_relator, a.data_decisao, coalesce(a.ementa, '') AS ementa
FROM acordaos a JOIN hits USING (id)
ORDER BY a.data_decisao DESC NULLS LAST, a.id LIMIT 20
"""

MATCH_COUNT_SQL = _TOKENS + _DANO_MORAL + f"""
SELECT count(*) AS total FROM acordaos a JOIN hits USING (id)
WHERE translate(a.sigla_classe, {_ASCII}) LIKE '%resp%' AND a.data_decisao >= '20230101'
"""

FACET_BODY_SQL = _TOKENS + _DANO_MORAL + """
SELECT a.orgao_julgador, count(*) AS cnt FROM acordaos a JOIN hits USING (id) GROUP BY a.orgao_julgador
"""

FACET_CLASS_SQL = _TOKENS + _DANO_MORAL + """
SELECT a.sigla_classe, count(*) AS cnt FROM acordaos a JOIN hits USING (id) GROUP BY a.sigla_classe
ORDER BY cnt DESC, a.sigla_classe ASC NULLS FIRST LIMIT 10
"""

FACET_JUDGE_SQL = _TOKENS + _DANO_MORAL + """
SELECT a.ministro_relator, count(*) AS cnt FROM acordaos a JOIN hits USING (id) GROUP BY a.ministro_relator
ORDER BY cnt DESC, a.ministro_relator ASC NULLS FIRST LIMIT 10
"""

FACET_YEAR_SQL = _TOKENS + _DANO_MORAL + """
SELECT substr(a.data_decisao, 1, 4) AS ano, count(*) AS cnt FROM acordaos a JOIN hits USING (id)
WHERE a.data_decisao <> '' GROUP BY ano ORDER BY ano DESC LIMIT 15
"""

FACET_SHARE_SQL = _TOKENS + _DANO_MORAL + """
, m AS (SELECT a.* FROM acordaos a JOIN hits USING (id))
SELECT orgao_julgador, count(*) AS cnt, printf('%.1f', count(*) / (SELECT count(*) FROM m) * 100) AS pct
FROM m GROUP BY orgao_julgador
"""
