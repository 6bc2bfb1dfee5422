"""Reference SQL for the index tables, stated over the raw table (see ``search_sql``)."""

from acervo.plans.search_sql import _TOKENS

TOKENIZE_SQL = _TOKENS + "SELECT id, field, CAST(pos AS INTEGER) AS pos, term FROM toks"

BUILD_POSTINGS_SQL = _TOKENS + """
SELECT term, id, field, list(CAST(pos AS INTEGER) ORDER BY pos) AS positions FROM toks GROUP BY term, id, field
"""

TERM_STATISTICS_SQL = _TOKENS + """
SELECT term, count(DISTINCT id) AS df, (SELECT n_docs FROM corpus) AS n_docs, (SELECT avgdl FROM corpus) AS avgdl
FROM toks GROUP BY term
"""

BUILD_SEARCH_INDEX_SQL = _TOKENS + "SELECT id, dl FROM lengths"

APPROX_TOP_TERMS_SQL = _TOKENS + """
SELECT term, CAST(count(DISTINCT id) AS DOUBLE) AS df_estimate FROM toks GROUP BY term
ORDER BY df_estimate DESC, term LIMIT 100
"""
