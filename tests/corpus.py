"""A six-decision corpus built by the tests; all rows are made up."""

from acervo.schema import DECISION_COLUMNS, DECISION_SCHEMA

# id, orgao_julgador, sigla_classe, ministro_relator, data_decisao, ementa, decisao, notas
_ROWS = [
    ("1", "TERCEIRA TURMA", "REsp", "MARIA EXEMPLO", "20240305",
     "Dano moral coletivo. Ação civil pública.", "Recurso provido.", None),
    ("2", "QUARTA TURMA", "AgInt no AREsp", "JOÃO D'ÁVILA", "20230101",
     "Dano material e dano moral.", "Agravo desprovido.", None),
    ("3", "QUARTA TURMA", "HC", "JOÃO D'ÁVILA", "20221231",
     "Prescrição intercorrente. Dano", "Moral não examinada.", None),
    ("4", "SEGUNDA TURMA", "REsp", "ANA TESTE", "",
     "Consumidor. Relação de consumo.", "", "acao consumidora"),
    ("5", "CORTE ESPECIAL", "EREsp", "ANA TESTE", None,
     "Lucro cessante.", "Embargos rejeitados.", None),
    ("6", "TERCEIRA TURMA", "RHC", None, "20240305", "", "", None),
]


def small_corpus(spark):
    rows = []
    for id_, body, klass, judge, date, ementa, decisao, notas in _ROWS:
        rec = {c: None for c in DECISION_COLUMNS}
        rec.update(id=id_, orgao_julgador=body, sigla_classe=klass, ministro_relator=judge,
                   data_decisao=date, ementa=ementa, decisao=decisao, notas=notas)
        rows.append(tuple(rec[c] for c in DECISION_COLUMNS))
    return spark.createDataFrame(rows, DECISION_SCHEMA)
