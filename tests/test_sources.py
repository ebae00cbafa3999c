"""Landing CSV reader: columns by header name, line numbers, missing columns, bad keys."""

from __future__ import annotations

import os

from sorteio.sources.landing import read_landing_csv


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_landing_files(spark, tmp_path):
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    # Made-up landing files: the early file lacks tipo_titulo, the later one has
    # an extra column, a padded status, a quoted comma and a bad key.
    _write(old, "contratos_20230103_000.csv",
           "id,cliente_id,valor_mensal,data_inicio,status\n"
           "1,10,90,2023-01-01,ATIVO\n"
           "2,11,\"1.234,56\",2023-01-02, ATIVO \n")
    _write(new, "contratos_20230501_000.csv",
           "id,cliente_id,valor_mensal,data_inicio,status,tipo_titulo,extra\n"
           "3,12,150,2023-04-30,RESGATADO,Mensal,x\n"
           "abc,13,50,2023-05-01,ATIVO,Anual,y\n"
           "5.0,14,50,2023-05-01,ATIVO,Anual,z\n")
    df = read_landing_csv(spark, [old, new], "contratos")
    assert df.columns == ["id", "cliente_id", "valor_mensal", "data_inicio", "status", "tipo_titulo",
                          "arquivo", "linha"]
    rows = sorted((r.arquivo, r.linha, r.id, r.valor_mensal, r.status, r.tipo_titulo) for r in df.collect())
    assert rows == [
        ("contratos_20230103_000.csv", 2, 1, "90", "ATIVO", None),
        ("contratos_20230103_000.csv", 3, 2, "1.234,56", " ATIVO ", None),
        ("contratos_20230501_000.csv", 2, 3, "150", "RESGATADO", "Mensal"),
        ("contratos_20230501_000.csv", 3, None, "50", "ATIVO", "Anual"),
        ("contratos_20230501_000.csv", 4, 5, "50", "ATIVO", "Anual"),
    ]


def test_one_folder_with_old_and_new_layouts(spark, tmp_path):
    # Made-up files: a column added later, another order of columns, and a text with a comma, quotes and a line break.
    folder = str(tmp_path)
    _write(folder, "clientes_20230103_000.csv", "id,nome\n1,Ana\n1,Ana\n")
    _write(folder, "clientes_20230104_000.csv", "\ufeffnome,id,estado\n\"Silva, \"\"Rio\"\"\nLtda\",2,SP\n")
    _write(folder, "clientes_20230105_000.csv", "id,nome,estado,extra\n3,,RJ,x\n")
    _write(folder, "clientes_20230106_000.csv", "id,nome\n")
    got = sorted((r.arquivo[9:17], r.linha, r.id, r.nome, r.estado) for r in read_landing_csv(spark, folder, "clientes").collect())
    assert got == [("20230103", 2, 1, "Ana", None), ("20230103", 3, 1, "Ana", None), ("20230104", 2, 2, 'Silva, "Rio"\nLtda', "SP"),
                   ("20230105", 2, 3, None, "RJ")]


def test_lines_are_bound_without_a_shuffle(spark, tmp_path):
    # A made-up landing file with a line break inside a value.
    _write(str(tmp_path), "clientes_20230103_000.csv", 'id,nome\n1,"Ana\nMaria"\n2,Rui\n')
    lines = read_landing_csv(spark, str(tmp_path), "clientes")
    assert "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.linha, r.id, r.nome) for r in lines.collect()) == [(2, 1, "Ana\nMaria"), (3, 2, "Rui")]
