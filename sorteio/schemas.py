"""One registry of table layouts for the landing data, the star schema and the BI model.

Each layout lists ``(column, type)`` in table order; ``REQUIRED`` names the
columns that may never be NULL (the primary keys). Parquet catalog tables do
not keep NOT NULL, so the loaders enforce required columns before writing and
the catalog records them in a table property.
"""

from __future__ import annotations

from pyspark.sql import types as T

Layout = list[tuple[str, str]]

# Landing tables as received: integer keys, everything else text, plus the
# landing file name and line.
LANDING: dict[str, Layout] = {
    "clientes": [("id", "bigint"), ("nome", "string"), ("estado", "string"), ("idade", "int"),
                 ("faixa_etaria", "string"), ("renda_mensal", "string"), ("data_inicio", "string"),
                 ("cpf_cnpj", "string"), ("arquivo", "string"), ("linha", "bigint")],
    "contratos": [("id", "bigint"), ("cliente_id", "bigint"), ("valor_mensal", "string"),
                  ("data_inicio", "string"), ("status", "string"), ("tipo_titulo", "string"),
                  ("arquivo", "string"), ("linha", "bigint")],
    "premios": [("id", "bigint"), ("contrato_id", "bigint"), ("data_premio", "string"),
                ("valor", "string"), ("arquivo", "string"), ("linha", "bigint")],
    "resgates": [("id", "bigint"), ("contrato_id", "bigint"), ("data_resgate", "string"),
                 ("valor", "string"), ("arquivo", "string"), ("linha", "bigint")],
}

# Star schema: original columns, then the columns added by later releases.
STAR: dict[str, Layout] = {
    "dim_cliente": [("id", "bigint"), ("nome", "string"), ("estado", "string"),
                    ("data_inicio", "date"), ("idade", "int"), ("faixa_etaria", "string"),
                    ("renda_mensal", "decimal(12,2)")],
    "fact_contrato": [("id", "bigint"), ("cliente_id", "bigint"), ("valor_mensal", "decimal(12,2)"),
                      ("data_inicio", "date"), ("status", "string"), ("tipo_titulo", "string"),
                      ("rentabilidade_estim", "decimal(10,6)")],
    "fact_premio": [("id", "bigint"), ("contrato_id", "bigint"), ("data_premio", "date"),
                    ("valor", "decimal(12,2)")],
    "fact_resgate": [("id", "bigint"), ("contrato_id", "bigint"), ("data_resgate", "date"),
                     ("valor", "decimal(12,2)")],
    "kpi_contribuicoes_mensais": [("mes", "date"), ("total_mensal", "decimal(22,2)")],
}

# Columns each star table gained after its first release, in the order added.
STAR_LATER_COLUMNS: dict[str, list[str]] = {
    "dim_cliente": ["idade", "faixa_etaria", "renda_mensal"],
    "fact_contrato": ["tipo_titulo", "rentabilidade_estim"],
}

# Parent tables first: the load order, and the reverse of the truncate order.
STAR_LOAD_ORDER = ["dim_cliente", "fact_contrato", "fact_premio", "fact_resgate"]

# Landing table feeding each star table.
STAR_SOURCE = {"dim_cliente": "clientes", "fact_contrato": "contratos",
               "fact_premio": "premios", "fact_resgate": "resgates"}

CALENDAR: Layout = [("dt", "date"), ("ano", "int"), ("mes_num", "int"), ("dia", "int"),
                    ("trimestre", "int"), ("semana_ano", "int"), ("eh_fim_de_semana", "boolean"),
                    ("primeiro_dia_mes", "date"), ("ultimo_dia_mes", "date"), ("ano_mes", "string"),
                    ("mes_abrev", "string")]

BI: dict[str, Layout] = {
    "clientes": [("id", "bigint"), ("nome", "string"), ("estado", "string"), ("idade", "int"),
                 ("faixa_etaria", "string"), ("renda_mensal", "decimal(12,2)"),
                 ("data_inicio", "date"), ("cpf_cnpj", "string")],
    "contratos": [("id", "bigint"), ("cliente_id", "bigint"), ("valor", "decimal(12,2)"),
                  ("data_inicio", "date"), ("status", "string"), ("tipo_titulo", "string")],
    "premios": [("id", "bigint"), ("contrato_id", "bigint"), ("data_premio", "date"),
                ("valor_premio", "decimal(12,2)")],
    "resgates": [("id", "bigint"), ("contrato_id", "bigint"), ("data_ref", "date"),
                 ("valor_resgate", "decimal(12,2)")],
    "dim_calendario": CALENDAR,
}

REQUIRED: dict[str, list[str]] = {
    **{name: ["id"] for name in STAR if name != "kpi_contribuicoes_mensais"},
    "kpi_contribuicoes_mensais": [],
    **{name: ["id"] for name in BI if name != "dim_calendario"},
    "dim_calendario": ["dt"],
}

# Text columns limited in length by the star schema.
STAR_MAX_LENGTH = {("dim_cliente", "estado"): 2}


_SIMPLE_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
                 "date": T.DateType(), "boolean": T.BooleanType(), "double": T.DoubleType(),
                 "timestamp": T.TimestampType()}


def data_type(name: str) -> T.DataType:
    """The Spark type of a layout type name (no session needed)."""
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def struct_type(layout: Layout, required: list[str] | None = None) -> T.StructType:
    required = set(required or [])
    return T.StructType([T.StructField(name, data_type(dtype), name not in required) for name, dtype in layout])


def ddl(layout: Layout, only: list[str] | None = None) -> str:
    cols = [(n, t) for n, t in layout if only is None or n in only]
    return ", ".join(f"`{n}` {t}" for n, t in cols)
