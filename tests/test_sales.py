"""Sales analytics on twelve store rows (store sample values) and odd rows."""

import datetime as dt
from decimal import Decimal

from quarry.operators import sales

CSV = """data,pedido_id,produto,categoria,quantidade,preco_unitario,canal,cidade,vendedor
2026-01-05,1001,Camiseta Basica,Roupas,3,49.90,Loja Fisica,Sao Paulo,Ana
2026-01-05,1002,Tenis Runner,Calcados,1,299.90,E-commerce,Rio de Janeiro,Bruno
2026-01-06,1003,Jaqueta Jeans,Roupas,2,189.90,Marketplace,Belo Horizonte,Camila
2026-01-06,1004,Mochila Urbana,Acessorios,4,129.90,Loja Fisica,Curitiba,Diego
2026-01-07,1005,Fone Bluetooth,Eletronicos,2,219.90,E-commerce,Porto Alegre,Erica
2026-01-07,1006,Relogio Esportivo,Acessorios,1,399.90,Loja Fisica,Salvador,Felipe
2026-01-08,1007,Calca Slim,Roupas,5,119.90,Marketplace,Sao Paulo,Ana
2026-01-08,1008,Notebook 14,Eletronicos,1,3899.00,E-commerce,Recife,Gustavo
2026-01-09,1009,Mouse Sem Fio,Eletronicos,6,89.90,E-commerce,Fortaleza,Helena
2026-01-09,1010,Boné Street,Acessorios,7,59.90,Loja Fisica,Goiania,Igor
2026-01-10,1011,Saia Midi,Roupas,2,139.90,Marketplace,Campinas,Juliana
2026-01-10,1012,Sandalia Conforto,Calcados,3,159.90,Loja Fisica,Santos,Karina"""


def test_numeric_summary(spark):
    df = spark.createDataFrame([(v,) for v in [10, 12, 17, 19, 22]], "value int")
    r = sales.numeric_summary(df, "value").first()
    assert (r.n, r.mean, r.std_sample, r.std_population) == (5, 16.0, 4.95, 4.43)
    one = spark.createDataFrame([("a", 3, 1)], "category string, quantity int, order_id long")
    r1 = sales.quantity_summary(one).first()
    assert r1.std_sample is None and r1.std_population == 0.0


def test_odd_sales_rows(spark):
    cols = ("sale_date date, order_id long, product string, category string, quantity int, "
            "unit_price decimal(12,2), channel string, city string, seller string")
    d = dt.date(2026, 1, 1)
    rows = [(d, 1, "p", "c", 2, Decimal("1.00"), "A", "x", "s"), (d, 1, "p", "c", 2, Decimal("1.00"), "A", "x", "s"),
            (d, 2, "p", "c", None, Decimal("1.00"), " a ", "x", "s"), (d, 3, "p", "c", -1, Decimal("2.50"), None, "x", "s"),
            (d, 4, "p", "c", 0, None, None, "y", "t")]
    df = spark.createDataFrame(rows, cols)
    got = {r.channel: (r.n_lines, r.revenue) for r in sales.revenue_by(df).collect()}
    assert got == {"A": (1, Decimal("2.00")), " a ": (1, Decimal("0.00")), None: (2, Decimal("-2.50"))}
    roll = {(r.city, r.category, r.level): (r.units, r.revenue) for r in sales.revenue_rollup(df).collect()}
    assert roll == {("x", "c", 0): (1, Decimal("-0.50")), ("x", None, 1): (1, Decimal("-0.50")),
                    (None, None, 2): (1, Decimal("-0.50"))}
