"""Fixed schemas and names of the decision store.

Nothing here is inferred from data: the stored decision table always has the
22 string columns below, in this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Stored decision columns, in stored order.
DECISION_COLUMNS = (
    "id",
    "numero_documento",
    "numero_processo",
    "numero_registro",
    "sigla_classe",
    "descricao_classe",
    "classe_padronizada",
    "orgao_julgador",
    "ministro_relator",
    "data_publicacao",
    "ementa",
    "tipo_decisao",
    "data_decisao",
    "decisao",
    "jurisprudencia_citada",
    "notas",
    "informacoes_complementares",
    "termos_auxiliares",
    "tese_juridica",
    "tema",
    "referencias_legislativas",
    "acordaos_similares",
)

DECISION_SCHEMA = T.StructType([T.StructField(c, T.StringType(), c != "id") for c in DECISION_COLUMNS])

# Columns added to the store after its first layout; older rows lack them.
LATER_COLUMNS = ("numero_documento", "classe_padronizada")

# The six searchable text fields.
INDEXED_FIELDS = (
    "ementa",
    "decisao",
    "notas",
    "informacoes_complementares",
    "termos_auxiliares",
    "tese_juridica",
)

# Raw camelCase key, stored column, value when the key is absent ("" or None).
RAW_FIELDS = (
    ("id", "id", None),
    ("numeroDocumento", "numero_documento", None),
    ("numeroProcesso", "numero_processo", ""),
    ("numeroRegistro", "numero_registro", ""),
    ("siglaClasse", "sigla_classe", ""),
    ("descricaoClasse", "descricao_classe", ""),
    ("classePadronizada", "classe_padronizada", None),
    ("nomeOrgaoJulgador", "orgao_julgador", ""),
    ("ministroRelator", "ministro_relator", ""),
    ("dataPublicacao", "data_publicacao", ""),
    ("ementa", "ementa", ""),
    ("tipoDeDecisao", "tipo_decisao", ""),
    ("dataDecisao", "data_decisao", ""),
    ("decisao", "decisao", ""),
    ("jurisprudenciaCitada", "jurisprudencia_citada", None),
    ("notas", "notas", None),
    ("informacoesComplementares", "informacoes_complementares", None),
    ("termosAuxiliares", "termos_auxiliares", None),
    ("teseJuridica", "tese_juridica", None),
    ("tema", "tema", None),
    ("referenciasLegislativas", "referencias_legislativas", ""),
    ("acordaosSimilares", "acordaos_similares", ""),
)

# Raw keys whose value is a list that is stored as JSON text.
LIST_KEYS = ("referenciasLegislativas", "acordaosSimilares")

# The ten dataset names of the open-data catalogue, one per judging body.
KNOWN_DATASETS = (
    "decisoes-corte-especial",
    "decisoes-primeira-secao",
    "decisoes-segunda-secao",
    "decisoes-terceira-secao",
    "decisoes-primeira-turma",
    "decisoes-segunda-turma",
    "decisoes-terceira-turma",
    "decisoes-quarta-turma",
    "decisoes-quinta-turma",
    "decisoes-sexta-turma",
)

CATALOG_COLUMNS = ("dataset", "position", "resource_id", "name", "format", "url")

CATALOG_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType(), False),
    T.StructField("position", T.LongType(), False),
    T.StructField("resource_id", T.StringType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("listed_at", T.TimestampType(), False),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType(), False),
    T.StructField("resource_id", T.StringType(), False),
    T.StructField("resource_name", T.StringType()),
    T.StructField("downloaded_at", T.TimestampType()),
])

LANDED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("dataset", T.StringType(), False),
    T.StructField("resource_id", T.StringType(), False),
    T.StructField("modified_at", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), False),
])
