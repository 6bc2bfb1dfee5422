"""Legal citation pieces as Column expressions over the whole table.

A citation reads ``(STJ., REsp n. 1.234.567, relator Ministro João D'Ávila,
Terceira Turma, julgado em 5/3/2024, DJE de 8/3/2024).``  Each piece has its
own function; a piece that does not apply is NULL, and ``citation`` joins the
pieces that are present.

The rules follow the text conventions of the decision viewer:

* a case number that is an integer literal (optional surrounding white space,
  optional sign, decimal digits with single underscores between digits) is
  written with ``.`` between groups of three digits and no leading zeros;
  anything else is kept as it is;
* names are title-cased the way Python's ``str.title`` does it: a cased letter
  at the start or after an uncased character becomes title case, every other
  cased letter lower case (``D'ÁVILA`` gives ``D'Ávila``, ``TJ/RS`` ``Tj/Rs``);
* the judgment date ``YYYYMMDD`` becomes ``julgado em D/M/YYYY`` with no zero
  padding and no calendar check;
* the publication field contributes ``SOURCE de D/M/YYYY`` when it starts
  with a source, white space, ``DATA:`` and a ``dd/mm/yyyy`` date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() and int() see it.
_WS = r"[\s\x1c-\x1f]"
_INT_LITERAL = rf"(?U)^{_WS}*([+-]?)([0-9]+(?:_[0-9]+)*){_WS}*$"

# Letters with case: upper, lower and title case (including Other_Lowercase/Other_Uppercase).
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_CASE_RUNS = rf"[{_CASED}]+|[^{_CASED}]+"

_PUBLICATION = r"(?U)^(\S+)\s+DATA:\s*([0-9]{2})/([0-9]{2})/([0-9]{4})"


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def int_literal_text(c: Column) -> Column:
    """Canonical decimal text of an integer literal (``' 007'`` gives ``'7'``), else NULL."""
    is_int = c.rlike(_INT_LITERAL)
    sign = F.regexp_extract(c, _INT_LITERAL, 1)
    digits = F.regexp_replace(F.regexp_extract(c, _INT_LITERAL, 2), "_", "")
    digits = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    signed = F.when((sign == "-") & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits)
    return F.when(is_int, signed)


def group_thousands(c: Column) -> Column:
    """Insert ``.`` between groups of three digits of a canonical integer text."""
    return F.regexp_replace(c, r"([0-9])(?=(?:[0-9]{3})+$)", "$1.")


def case_number(klass: Column, number: Column) -> Column:
    """``<class> n. <number>`` when both are non-empty, else NULL."""
    as_int = int_literal_text(number)
    shown = F.coalesce(group_thousands(as_int), number)
    return F.when(_non_empty(klass) & _non_empty(number), F.concat(klass, F.lit(" n. "), shown))


def title_case(c: Column) -> Column:
    """Python-style title case; NULL stays NULL."""
    runs = F.regexp_extract_all(c, F.lit(_CASE_RUNS), F.lit(0))
    fixed = F.transform(runs, lambda r: F.when(r.rlike(f"^[{_CASED}]"), F.initcap(r)).otherwise(r))
    return F.array_join(fixed, "")


def decision_date_text(date: Column) -> Column:
    """``julgado em D/M/YYYY`` for an 8-character date with integer day and month, else NULL."""
    day = int_literal_text(F.substring(date, 7, 2))
    month = int_literal_text(F.substring(date, 5, 2))
    ok = (F.length(date) == 8) & day.isNotNull() & month.isNotNull()
    return F.when(ok, F.concat(F.lit("julgado em "), day, F.lit("/"), month, F.lit("/"), F.substring(date, 1, 4)))


def publication_text(publication: Column) -> Column:
    """``SOURCE de D/M/YYYY`` from a field starting ``SOURCE DATA:dd/mm/yyyy``, else NULL."""
    def part(i: int) -> Column:
        return F.regexp_extract(publication, _PUBLICATION, i)

    ok = publication.rlike(_PUBLICATION)
    day = int_literal_text(part(2))
    month = int_literal_text(part(3))
    return F.when(ok, F.concat(part(1), F.lit(" de "), day, F.lit("/"), month, F.lit("/"), part(4)))


def citation(klass: Column, number: Column, judge: Column, body: Column, date: Column,
             publication: Column) -> Column:
    """The full citation; absent pieces are skipped, so all-NULL input gives ``(STJ.).``"""
    parts = [
        F.lit("STJ."),
        case_number(klass, number),
        F.when(_non_empty(judge), F.concat(F.lit("relator Ministro "), title_case(judge))),
        F.when(_non_empty(body), title_case(body)),
        F.when(_non_empty(date), decision_date_text(date)),
        F.when(_non_empty(publication), publication_text(publication)),
    ]
    return F.concat(F.lit("("), F.concat_ws(", ", *parts), F.lit(")."))


def citation_of_row() -> Column:
    """``citation`` over the stored column names."""
    return citation(F.col("sigla_classe"), F.col("numero_processo"), F.col("ministro_relator"),
                    F.col("orgao_julgador"), F.col("data_decisao"), F.col("data_publicacao"))


def record_title() -> Column:
    """``<class> - Processo <number>`` with NULL written as ``None``."""
    return F.concat(F.coalesce(F.col("sigla_classe"), F.lit("None")), F.lit(" - Processo "),
                    F.coalesce(F.col("numero_processo"), F.lit("None")))
