"""Waveform and signal jobs over ``wave_samples`` (and ``asset_cov`` for the 2-D transform)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions import temporal
from tickloom.operators import signal as sg
from tickloom.operators import waveform as wf
from tickloom.session import run_dir, ship_package
from tickloom.sources.tables import read_table

K_HEAD = 16
TEMPLATE_LEN = 32
CC_THRESHOLD = 0.95
MAX_TEMPLATES = 100_000
FRAME_KEYS = ["sid", "run_no", "block_no"]

# Reference SQL (DuckDB): the Fourier sums written out.
NOISE_SPECTRUM_SQL = """
WITH s AS (SELECT sid, rate, ts, max(value) AS x FROM wave_samples
           WHERE value IS NOT NULL AND NOT isnan(value) AND rate > 0 GROUP BY ALL),
b AS (SELECT *, coalesce(abs((epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1000.0 - 1000.0 / rate) >= 1, true) AS brk
      FROM s WINDOW w AS (PARTITION BY sid, rate ORDER BY ts)),
r AS (SELECT *, sum(CAST(brk AS INT)) OVER (PARTITION BY sid, rate ORDER BY ts) AS run FROM b),
p AS (SELECT *, row_number() OVER (PARTITION BY sid, rate, run ORDER BY ts) - 1 AS pos FROM r),
w AS (SELECT sid, rate, run, pos // 256 AS win, pos % 256 AS n,
             x - avg(x) OVER (PARTITION BY sid, rate, run, pos // 256) AS x,
             count(*) OVER (PARTITION BY sid, rate, run, pos // 256) AS size FROM p),
f AS (SELECT sid, rate, run, win, k, sum(x * cos(2 * pi() * k * n / 256)) AS re, sum(x * sin(2 * pi() * k * n / 256)) AS im
      FROM w, (SELECT unnest(range(1, 129)) AS k) WHERE size = 256 GROUP BY ALL)
SELECT sid, rate, k, k * rate / 256 AS freq, avg(re * re + im * im) / 256 AS power, count(*) AS windows
FROM f GROUP BY ALL
"""


def _samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wave_samples")


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return wf.number_runs(wf.clean_samples(_samples(spark, base_dir)))


def frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive's blocks: ``(sid, run_no, block_no, start_ts, rate, n, values)``."""
    return wf.run_blocks(_runs(spark, base_dir))


def waveform_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine null samples; store run blocks as Parquet partitioned by day."""
    out = run_dir(spark, "waveform_archive")
    samples = _samples(spark, base_dir)
    wf.quarantined_samples(samples).write.mode("error").parquet(f"{out}/quarantine")
    blocks = wf.run_blocks(wf.number_runs(wf.clean_samples(samples)))
    blocks.withColumn("day", F.to_date("start_ts")).write.mode("error") \
        .partitionBy("day").parquet(f"{out}/blocks")
    return spark.read.parquet(f"{out}/blocks").drop("day")


def waveform_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return wf.run_segments(_runs(spark, base_dir))


def noise_spectrum(spark: SparkSession, base_dir: str) -> DataFrame:
    ship_package(spark)
    return wf.noise_spectrum(_samples(spark, base_dir))


def waveform_pack(spark: SparkSession, base_dir: str) -> DataFrame:
    return wf.pack_series(wf.clean_samples(_samples(spark, base_dir)))


def waveform_expand(spark: SparkSession, base_dir: str) -> DataFrame:
    return wf.expand_blocks(frames(spark, base_dir))


def waveform_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return wf.block_info(frames(spark, base_dir))


def _explode_coef(df: DataFrame, arr: str, index: str, value: str) -> DataFrame:
    return df.select(*FRAME_KEYS, F.posexplode(arr).alias(index, value)).withColumn(
        index, F.col(index).cast("int"))


def dct(spark: SparkSession, base_dir: str) -> DataFrame:
    ship_package(spark)
    f = frames(spark, base_dir).withColumn("_c", sg.dct(F.col("values")))
    return _explode_coef(f, "_c", "k", "coef")


def dst(spark: SparkSession, base_dir: str) -> DataFrame:
    ship_package(spark)
    f = frames(spark, base_dir).withColumn("_c", sg.dst(F.col("values")))
    return _explode_coef(f, "_c", "k", "coef")


def _dwt(spark: SparkSession, base_dir: str) -> DataFrame:
    f = frames(spark, base_dir).withColumn("_p", sg.haar_dwt(F.col("values")))
    return f.select(*FRAME_KEYS, F.posexplode("_p").alias("i", "_c")).select(
        *FRAME_KEYS, F.col("i").cast("int").alias("i"), "_c.ca", "_c.cd")


def dwt(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dwt(spark, base_dir)


def idwt(spark: SparkSession, base_dir: str) -> DataFrame:
    coefs = _dwt(spark, base_dir)
    x0, x1 = sg.haar_idwt(F.col("ca"), F.col("cd"))
    rows = coefs.select(*FRAME_KEYS, F.posexplode(F.array(x0, x1)).alias("_j", "value"),
                        F.col("i"))
    return rows.select(*FRAME_KEYS, (F.col("i") * 2 + F.col("_j")).cast("int").alias("m"), "value")


def _spectra(spark: SparkSession, base_dir: str) -> DataFrame:
    ship_package(spark)
    return frames(spark, base_dir).withColumn("_s", sg.fft(F.col("values")))


def fft(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _spectra(spark, base_dir)
    rows = s.select(*FRAME_KEYS, F.posexplode(F.arrays_zip(F.col("_s.re").alias("re"),
                                                           F.col("_s.im").alias("im")))
                    .alias("k", "_z"))
    return rows.select(*FRAME_KEYS, F.col("k").cast("int").alias("k"), "_z.re", "_z.im")


def ifft(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _spectra(spark, base_dir).withColumn("_x", sg.ifft(F.col("_s.re"), F.col("_s.im")))
    rows = s.select(*FRAME_KEYS, F.posexplode(F.arrays_zip(F.col("_x.re").alias("re"),
                                                           F.col("_x.im").alias("im")))
                    .alias("m", "_z"))
    return rows.select(*FRAME_KEYS, F.col("m").cast("int").alias("m"), "_z.re", "_z.im")


def complex_ops(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _spectra(spark, base_dir)
    n = F.size("_s.re")

    def at(arr, i):
        return F.element_at(arr, i + 1)

    def row(k):
        nxt = F.pmod(k + 1, n)
        zr, zi = at(F.col("_s.re"), k), at(F.col("_s.im"), k)
        wr, wi = at(F.col("_s.re"), nxt), at(F.col("_s.im"), nxt)
        pr, pi = sg.complex_mul(zr, zi, wr, wi)
        return F.struct(k.alias("k"), sg.complex_abs(zr, zi).alias("abs_z"),
                        pr.alias("prod_re"), pi.alias("prod_im"))

    rows = s.select(*FRAME_KEYS, F.explode(F.transform(F.sequence(F.lit(0), n - 1), row)).alias("_r"))
    return rows.select(*FRAME_KEYS, F.col("_r.k").cast("int").alias("k"), "_r.abs_z",
                       "_r.prod_re", "_r.prod_im")


def dct_parallel(spark: SparkSession, base_dir: str) -> DataFrame:
    series = wf.clean_samples(_samples(spark, base_dir))
    return sg.dct_head(series, ["sid"], "ts", F.date_trunc("hour", F.col("ts")), K_HEAD)


def _fft_lines(cells: DataFrame, line: str, pos: str, out_pos: str) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct(pos, "re", "im")))
    g = cells.groupBy(line).agg(ordered.alias("_o"))
    g = g.withColumn("_f", sg.complex_fft(F.transform("_o", lambda s: s["re"]),
                                          F.transform("_o", lambda s: s["im"])))
    rows = g.select(line, F.posexplode(F.arrays_zip(F.col("_f.re").alias("re"),
                                                    F.col("_f.im").alias("im"))).alias(out_pos, "_z"))
    return rows.select(line, F.col(out_pos).cast("int").alias(out_pos), "_z.re", "_z.im")


def fft2_long(cells: DataFrame) -> DataFrame:
    """2-D DFT of ``(r, c, re, im)``: transform rows, shuffle, transform columns."""
    by_row = _fft_lines(cells, "r", "c", "v")
    return _fft_lines(by_row, "v", "r", "u").select("u", "v", "re", "im")


def fft2(spark: SparkSession, base_dir: str) -> DataFrame:
    ship_package(spark)
    cov = read_table(spark, base_dir, "asset_cov").dropDuplicates(["asset_i", "asset_j"])
    codes = cov.select(F.col("asset_i").alias("code")).union(cov.select("asset_j")).distinct()
    pos = codes.select("code", (F.dense_rank().over(Window.orderBy("code")) - 1).alias("p"))
    pos = F.broadcast(pos)
    cells = cov.join(pos.withColumnRenamed("code", "asset_i").withColumnRenamed("p", "r"), "asset_i") \
               .join(pos.withColumnRenamed("code", "asset_j").withColumnRenamed("p", "c"), "asset_j") \
               .select("r", "c", F.col("q").alias("re"), F.lit(0.0).alias("im"))
    return fft2_long(cells)


def cross_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows of every run whose Pearson correlation with a template reaches the threshold."""
    ship_package(spark)
    runs = _runs(spark, base_dir)
    head = runs.where((F.col("run_no") == 0) & (F.col("pos") < TEMPLATE_LEN)).groupBy("sid").agg(
        F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("_o"))
    head = head.where(F.size("_o") == TEMPLATE_LEN)
    if head.limit(MAX_TEMPLATES + 1).count() > MAX_TEMPLATES:
        raise ValueError("too many templates to broadcast")
    templates = {r["sid"]: np.array([s["value"] for s in r["_o"]], dtype=float)
                 for r in head.collect()}

    step = wf.BLOCK_SIZE
    overlap = TEMPLATE_LEN - 1
    seg = F.call_function("div", F.col("pos"), F.lit(step))
    in_prev = (F.pmod(F.col("pos"), F.lit(step)) < overlap) & (seg > 0)
    rows = runs.withColumn("_seg", F.explode(F.when(in_prev, F.array(seg, seg - 1))
                                             .otherwise(F.array(seg))))
    segs = rows.groupBy("sid", "run_no", "_seg").agg(
        F.array_sort(F.collect_list(F.struct("pos", "value", temporal.ntz_micros(F.col("ts"))
                                             .alias("us")))).alias("_o"))
    segs = segs.select("sid", "run_no", (F.col("_seg") * step).alias("first_lag"),
                       F.greatest(F.lit(0), F.least(F.lit(step), F.size("_o") - overlap))
                        .alias("n_windows"),
                       F.transform("_o", lambda s: s["value"]).alias("values"),
                       F.transform("_o", lambda s: s["us"]).alias("us"))

    def correlate(batches):
        for pdf in batches:
            yield from sg.sliding_correlation(pdf, templates, TEMPLATE_LEN, CC_THRESHOLD)

    hits = segs.mapInPandas(correlate, "sid string, run_no int, lag int, template_id string, "
                                       "cc double, window_us bigint")
    return hits.select("sid", "run_no", "lag", "template_id",
                       temporal.micros_to_ntz(F.col("window_us")).alias("window_ts"), "cc")
