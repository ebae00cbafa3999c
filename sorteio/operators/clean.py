"""Cleaning of raw landing rows for the star model.

Every row is kept. Text loses surrounding Unicode white space and null
tokens; dates and amounts are parsed with declared formats, a bad value
becoming NULL. Keys and the landing position are copied unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorteio.functions import clean_text, parse_amount, parse_iso_date

# Per entity: how each column is cleaned. ``None`` copies the column.
RULES = {
    "clientes": {"id": None, "nome": "text", "estado": "text", "idade": None,
                 "faixa_etaria": "text", "renda_mensal": "amount", "data_inicio": "date",
                 "cpf_cnpj": "text", "arquivo": None, "linha": None},
    "contratos": {"id": None, "cliente_id": None, "valor_mensal": "amount", "data_inicio": "date",
                  "status": "text", "tipo_titulo": "text", "arquivo": None, "linha": None},
    "premios": {"id": None, "contrato_id": None, "data_premio": "date", "valor": "amount",
                "arquivo": None, "linha": None},
    "resgates": {"id": None, "contrato_id": None, "data_resgate": "date", "valor": "amount",
                 "arquivo": None, "linha": None},
}

_CLEANERS = {"text": clean_text, "amount": parse_amount, "date": parse_iso_date}


def clean(df: DataFrame, entity: str, trim_text: bool = True) -> DataFrame:
    """Clean the rows of one landing entity; columns the input lacks are skipped.

    ``trim_text=False`` keeps text columns as received (the BI model stores
    text untrimmed) while still parsing dates and amounts.
    """
    cols = []
    for name, rule in RULES[entity].items():
        if name not in df.columns:
            continue
        if rule is None or (rule == "text" and not trim_text):
            cols.append(F.col(name))
        else:
            cols.append(_CLEANERS[rule](F.col(name)).alias(name))
    extra = [F.col(c) for c in df.columns if c not in RULES[entity]]
    return df.select(*cols, *extra)


def clean_customers(df: DataFrame) -> DataFrame:
    return clean(df, "clientes")


def clean_contracts(df: DataFrame) -> DataFrame:
    return clean(df, "contratos")


def clean_prizes(df: DataFrame) -> DataFrame:
    return clean(df, "premios")


def clean_redemptions(df: DataFrame) -> DataFrame:
    return clean(df, "resgates")


# SQL restatement of the cleaning rules (DuckDB dialect), used to check the
# jobs against an independent engine. Each constant is a CTE list over the
# landing tables registered under their own names.

_WS_SQL = (r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
           r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_NUMBER_SQL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_SQL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)?$"


def _trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"


def _text_sql(c: str) -> str:
    t = _trim_sql(c)
    return f"(CASE WHEN {t} IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN NULL ELSE {t} END)"


def _amount_sql(c: str) -> str:
    t = _text_sql(c)
    return (f"(CASE WHEN regexp_matches({t}, '{_NUMBER_SQL}') THEN coalesce(TRY_CAST({t} AS DECIMAL(12,2)), "
            f"CASE WHEN TRY_CAST({t} AS DOUBLE) = 0 THEN CAST(0 AS DECIMAL(12,2)) END) END)")


def _date_sql(c: str) -> str:
    t = _text_sql(c)
    return (f"(CASE WHEN regexp_matches({t}, '{_ISO_SQL}') "
            f"THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) END)")


_SQL_CLEANERS = {"text": _text_sql, "amount": _amount_sql, "date": _date_sql}


def _clean_select_sql(entity: str) -> str:
    cols = [(f"{_SQL_CLEANERS[r](n)} AS {n}" if r else n) for n, r in RULES[entity].items()]
    return ", ".join(cols)


def _first_clean_sql(entity: str) -> str:
    return (f"first_{entity} AS (SELECT {_clean_select_sql(entity)} FROM (SELECT *, row_number() "
            f"OVER (PARTITION BY id ORDER BY arquivo, linha) AS _rn FROM {entity} WHERE id IS NOT NULL) "
            f"WHERE _rn = 1)")


CLEAN_CUSTOMERS_SQL = f"SELECT {_clean_select_sql('clientes')} FROM clientes"
CLEAN_CONTRACTS_SQL = f"SELECT {_clean_select_sql('contratos')} FROM contratos"
CLEAN_PRIZES_SQL = f"SELECT {_clean_select_sql('premios')} FROM premios"
CLEAN_REDEMPTIONS_SQL = f"SELECT {_clean_select_sql('resgates')} FROM resgates"

# ``first_<entity>`` CTEs: the first cleaned row per non-NULL id in input order.
FIRST_CLEAN_CTES_SQL = "WITH " + ", ".join(_first_clean_sql(e) for e in RULES)
