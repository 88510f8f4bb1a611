"""Sampling, balancing and splitting are repeatable and exact where promised."""

from pyspark.sql import functions as F

from omnicx.operators import sampling


def _keys(df):
    return sorted(tuple(r) for r in df.collect())


def test_sample_is_repeatable_across_partitionings(spark):
    df = spark.range(20000).select(F.col("id").alias("a"), (F.col("id") % 7).alias("b"))
    s1 = sampling.sample_rows(df, ["a", "b"], 0.5, seed=3)
    s2 = sampling.sample_rows(df.repartition(13), ["a", "b"], 0.5, seed=3)
    assert _keys(s1) == _keys(s2)
    assert abs(s1.count() - 10000) <= 200
    assert _keys(sampling.sample_rows(df, ["a", "b"], 0.5, seed=4)) != _keys(s1)


def test_cap_keeps_at_most_cap_rows(spark):
    df = spark.range(5000).select(F.col("id").alias("a"))
    capped = sampling.sample_rows(df, ["a"], 0.9, seed=1, cap=1000)
    assert capped.count() == 1000
    assert _keys(capped) == _keys(sampling.sample_rows(df.repartition(5), ["a"], 0.9, seed=1, cap=1000))


def test_undersample_gives_exactly_m_per_class(spark):
    df = spark.range(3000).select(F.col("id").alias("k"), F.when(F.col("id") % 5 == 0, 1).otherwise(0).alias("y"))
    df = df.unionByName(spark.createDataFrame([(99999, None)], "k long, y int"))
    out = sampling.undersample(df, "y", 10**6, ["k"], seed=9)
    counts = {r.y: r["count"] for r in out.groupBy("y").count().collect()}
    assert counts == {0: 600, 1: 600}
    assert out.select("k").distinct().count() == 1200
    small = sampling.undersample(df, "y", 50, ["k"], seed=9)
    assert {r.y: r["count"] for r in small.groupBy("y").count().collect()} == {0: 50, 1: 50}
    assert _keys(small) == _keys(sampling.undersample(df.repartition(7), "y", 50, ["k"], seed=9))


def test_split_keeps_customers_together(spark):
    df = spark.range(30000).select((F.col("id") % 12000).alias("cod_cliente"), F.col("id").alias("cod_contrato"))
    out = sampling.assign_split(df, "cod_cliente", seed=5)
    sides = out.groupBy("cod_cliente").agg(F.countDistinct("conjunto").alias("n"))
    assert sides.where("n > 1").count() == 0
    share = out.select("cod_cliente", "conjunto").distinct().where("conjunto = 'train'").count() / 12000
    assert abs(share - 0.7) < 0.02
    assert out.count() == 30000


def test_cap_reads_the_rows_once_and_is_exact_among_equal_values(spark):
    rows = spark.range(5000).withColumn("u", sampling.uniform_hash(1, ["id"]))
    chosen = sampling.cap_by_hash(rows, "u", 1234)
    assert chosen._jdf.queryExecution().optimizedPlan().toString().count("Range") == 1
    assert sorted(r.id for r in chosen.collect()) == sorted(r.id for r in rows.orderBy("u").limit(1234).collect())
    assert sampling.cap_by_hash(rows.union(rows), "u", 1235).count() == 1235
