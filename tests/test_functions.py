import datetime as dt

from pyspark.sql import functions as F

from ordermart.functions.scalar import (
    band,
    calendar_day_diff,
    haversine_km,
    money_sum,
    non_negative,
    title_case,
)
from ordermart.functions.text import normalized_words


def test_title_case_rules(spark):
    cases = [("SÃO PAULO", "São Paulo"), ("mogi-guacu", "Mogi-Guacu"),
             ("santa barbara d'oeste", "Santa Barbara D'oeste"),
             ("  alto  buritizal ", "  Alto  Buritizal "), ("a(b)c/d", "A(B)C/D"),
             ("x__y", "X__Y"), ("", ""), (None, None), ("ÉVORA\tnova", "Évora\tNova"),
             ("rio claro", "Rio Claro")]
    df = spark.createDataFrame([(a,) for a, _ in cases], "c string")
    got = [r[0] for r in df.select(title_case("c")).collect()]
    assert got == [b for _, b in cases]


def test_title_case_is_idempotent_and_case_blind(spark):
    df = spark.createDataFrame([("são JOSÉ do rio-preto",), ("SÃO josé DO RIO-PRETO",)], "c string")
    rows = df.select(title_case("c").alias("t"), title_case(title_case("c")).alias("tt")).collect()
    assert rows[0].t == rows[1].t == rows[0].tt == "São José Do Rio-Preto"


def test_calendar_day_diff_counts_date_boundaries(spark):
    df = spark.createDataFrame([
        (dt.datetime(2023, 1, 1, 23, 59), dt.datetime(2023, 1, 2, 0, 1)),
        (dt.datetime(2023, 1, 2, 10, 0), dt.datetime(2023, 1, 1, 9, 0)),
        (dt.datetime(2023, 1, 2, 10, 0), None)],
        "start timestamp_ntz, finish timestamp_ntz")
    got = [r[0] for r in df.select(calendar_day_diff("finish", "start")).collect()]
    assert got == [1, -1, None]


def test_non_negative_drops_null_nan_and_negative(spark):
    df = spark.createDataFrame([(0.0,), (-0.01,), (None,), (float("nan"),), (5.0,)], "v double")
    kept = [r.v for r in df.where(non_negative("v")).collect()]
    assert kept == [0.0, 5.0]


def test_money_sum_is_exact_to_the_cent(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (10.07,)] * 3, "v double")
    assert df.agg(money_sum("v")).first()[0] == 31.11


def test_haversine_known_distance_and_null(spark):
    df = spark.createDataFrame([(-23.55, -46.63, -22.91, -43.17), (None, -46.63, -22.91, -43.17)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert 355 < got[0] < 362
    assert got[1] is None


def test_band_edges(spark):
    df = spark.createDataFrame([(0.0,), (249.9,), (250.0,), (5000.0,), (None,), (-1.0,)], "w double")
    got = [r[0] for r in df.select(band("w", [0, 250, 1000, 5000],
                                        ["<250", "250-1000", "1000-5000", "5000+"])).collect()]
    assert got == ["<250", "<250", "250-1000", "5000+", "unknown", "unknown"]


def test_words_ignore_case_and_normal_form(spark):
    # made-up review texts: composed and decomposed accents, emoji and punctuation
    df = spark.createDataFrame([("ÓTIMO produto!! 👍 nota 10",), ("ótimo, PRODUTO",)], "t string")
    got = [r[0] for r in df.select(normalized_words(F.col("t"))).collect()]
    assert got[0] == ["ótimo", "produto", "nota", "10"]
    assert got[1] == ["ótimo", "produto"]
