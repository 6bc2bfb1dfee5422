"""Record lookups and detail views.

Lookups join requests to the store by exact id (no trimming or padding).  The
view columns are computed after the join, on the requested rows only.  A
popular id repeated across many requests is a skewed join key on the request
side; adaptive execution splits such partitions (skew join), and when the
matched side is small at run time it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.functions.citation import citation_of_row, record_title
from acervo.schema import DECISION_COLUMNS

_SECTIONS = (
    ("Ementa", "ementa"),
    ("Citação", None),
    ("Decisao", "decisao"),
    ("Informacoes Complementares", "informacoes_complementares"),
    ("Tese Juridica", "tese_juridica"),
    ("Jurisprudencia Citada", "jurisprudencia_citada"),
    ("Notas", "notas"),
    ("Termos Auxiliares", "termos_auxiliares"),
    ("Referencias Legislativas", "referencias_legislativas"),
)

_METADATA = (
    ("ID", "id"),
    ("Documento", "numero_documento"),
    ("Processo", "numero_processo"),
    ("Registro", "numero_registro"),
    ("Classe", "descricao_classe"),
    ("Classe Padronizada", "classe_padronizada"),
    ("Orgao Julgador", "orgao_julgador"),
    ("Relator", "ministro_relator"),
    ("Tipo Decisao", "tipo_decisao"),
    ("Data Decisao", "data_decisao"),
    ("Data Publicacao", "data_publicacao"),
)


def lookup_by_id(requests: DataFrame, decisions: DataFrame, request_id: str = "request_id",
                 record_id: str = "record_id") -> DataFrame:
    """One row per request whose id equals a stored id exactly: request id and the 22 columns."""
    req = requests.select(F.col(request_id).alias("_rid"), F.col(record_id).alias("id"))
    return req.join(decisions.select(*DECISION_COLUMNS), "id", "inner").select(
        F.col("_rid").alias(request_id), *DECISION_COLUMNS)


def record_detail(decisions: DataFrame) -> DataFrame:
    """Detail layout of every decision: title, citation, non-empty sections, metadata, tema."""
    cite = citation_of_row()
    sections = F.array(*[
        F.struct(F.lit(title).alias("title"), (cite if column is None else F.col(column)).alias("text"))
        for title, column in _SECTIONS
    ])
    present = F.filter(sections, lambda s: s["text"].isNotNull() & (s["text"] != ""))
    metadata = F.array(*[
        F.struct(F.lit(label).alias("label"), F.coalesce(F.col(column), F.lit("")).alias("value"))
        for label, column in _METADATA
    ])
    tema = F.when(F.col("tema").isNotNull() & (F.col("tema") != ""), F.col("tema"))
    return decisions.select("id", record_title().alias("title"), cite.alias("citation"),
                            present.alias("sections"), metadata.alias("metadata"), tema.alias("tema"))


def record_view(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Every request with ``found`` and, when found, the record's title and citation."""
    needed = ("id", "sigla_classe", "numero_processo", "ministro_relator", "orgao_julgador",
              "data_decisao", "data_publicacao")
    stored = decisions.select(*needed).withColumn("_found", F.lit(True))
    joined = requests.select("request_id", "record_id").join(
        stored, requests["record_id"] == stored["id"], "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return joined.select(
        "request_id", "record_id", found.alias("found"),
        F.when(found, record_title()).alias("title"),
        F.when(found, citation_of_row()).alias("citation"),
    )
