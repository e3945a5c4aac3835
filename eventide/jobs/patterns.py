"""Pattern-matching jobs over sensor readings (see :mod:`eventide.operators.patterns`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import patterns as P
from eventide.sources import read_table

# Readings kept for matching: non-null level and not late for a 5 s watermark,
# with each sensor's order (ts, seq) numbered.
_ON_TIME = """
WITH lv AS (SELECT sensor_id, ts, vc, seq FROM sensor_readings WHERE vc IS NOT NULL),
mx AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM lv),
ok AS (SELECT sensor_id, ts, vc, seq FROM mx WHERE m IS NULL OR ts >= m - 5000),
allr AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS pos,
                lead(seq) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS next_seq,
                lead(vc) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS next_vc FROM ok)
"""

CEP_SINGLE_SQL = _ON_TIME + "SELECT sensor_id, [seq] AS seqs FROM allr WHERE vc >= 50"
CEP_CONDITIONS_SQL = _ON_TIME + "SELECT sensor_id, [seq] AS seqs FROM allr WHERE (vc >= 50 AND vc > 100) OR vc < 20"

_HIGH = """,
hi AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS rn,
              lag(seq) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS p1,
              lag(seq, 2) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS p2
       FROM allr WHERE vc >= 50)
"""
CEP_TIMES_SQL = _ON_TIME + _HIGH + "SELECT sensor_id, [p1, seq] AS seqs FROM hi WHERE p1 IS NOT NULL"
CEP_TIMES_RANGE_SQL = _ON_TIME + _HIGH + """
SELECT sensor_id, [p1, seq] AS seqs FROM hi WHERE p1 IS NOT NULL
UNION ALL SELECT sensor_id, [p2, p1, seq] FROM hi WHERE p2 IS NOT NULL
"""


def _runs_sql(min_len: int, with_stop: bool) -> str:
    seg = """,
sg AS (SELECT *, sum(CASE WHEN vc >= 150 THEN 1 ELSE 0 END) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS seg
       FROM allr)""" if with_stop else """,
sg AS (SELECT *, 0 AS seg FROM allr)"""
    cand = "vc >= 50 AND vc < 150" if with_stop else "vc >= 50"
    return _ON_TIME + seg + f""",
c AS (SELECT *, row_number() OVER (PARTITION BY sensor_id, seg ORDER BY ts, seq) AS rn FROM sg WHERE {cand}),
l AS (SELECT sensor_id, seg, list(seq ORDER BY rn) AS seqs FROM c GROUP BY sensor_id, seg)
SELECT e.sensor_id, list_slice(l.seqs, s.rn, e.rn) AS seqs
FROM c e JOIN c s ON s.sensor_id = e.sensor_id AND s.seg = e.seg AND s.rn <= e.rn - {min_len - 1}
     AND e.ts - s.ts < 10000
JOIN l ON l.sensor_id = e.sensor_id AND l.seg = e.seg
"""


CEP_ONE_OR_MORE_SQL = _runs_sql(1, False)
CEP_TIMES_OR_MORE_SQL = _runs_sql(2, False)
CEP_UNTIL_SQL = _runs_sql(2, True)
CEP_COMBINATIONS_SQL = _ON_TIME + _HIGH + """
SELECT e.sensor_id, [s.seq, e.seq] AS seqs FROM hi e JOIN hi s
ON s.sensor_id = e.sensor_id AND s.rn < e.rn AND e.ts - s.ts < 10000
"""
CEP_FOLLOWED_BY_SQL = _ON_TIME + """,
nb AS (SELECT *, first_value(CASE WHEN vc < 20 THEN seq END IGNORE NULLS) OVER (
         PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b FROM allr)
SELECT sensor_id, [seq, b] AS seqs FROM nb WHERE vc >= 50 AND b IS NOT NULL
"""
CEP_FOLLOWED_BY_ANY_SQL = _ON_TIME + """
SELECT a.sensor_id, [a.seq, b.seq] AS seqs FROM allr a JOIN allr b
ON a.sensor_id = b.sensor_id AND b.pos > a.pos AND b.ts - a.ts < 10000
WHERE a.vc >= 50 AND b.vc < 20
"""
CEP_NOT_FOLLOWED_BY_SQL = _ON_TIME + """
SELECT sensor_id, [seq, next_seq] AS seqs FROM allr WHERE vc >= 50 AND next_vc >= 50 AND NOT next_vc < 20
"""


def _next_sql(greedy: bool) -> str:
    cond = "next_vc BETWEEN 48 AND 52" + (" AND next_vc < 50" if greedy else "")
    return _ON_TIME + _HIGH + f"""
SELECT sensor_id, [p1, seq, next_seq] AS seqs FROM hi WHERE p1 IS NOT NULL AND {cond}
UNION ALL SELECT sensor_id, [p2, p1, seq, next_seq] FROM hi WHERE p2 IS NOT NULL AND {cond}
"""


CEP_NEXT_SQL = _next_sql(False)

# cep_next matches with their stage-to-levels map.
CEP_SELECT_SQL = _ON_TIME + _HIGH + """,
levels AS (SELECT *, lag(vc) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS v1,
              lag(vc, 2) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS v2 FROM hi)
SELECT sensor_id, [p1, seq, next_seq] AS seqs, MAP {'loop': [v1, vc], 'next': [next_vc]} AS stages
FROM levels WHERE p1 IS NOT NULL AND next_vc BETWEEN 48 AND 52
UNION ALL
SELECT sensor_id, [p2, p1, seq, next_seq], MAP {'loop': [v2, v1, vc], 'next': [next_vc]}
FROM levels WHERE p2 IS NOT NULL AND next_vc BETWEEN 48 AND 52
"""
CEP_GREEDY_SQL = _next_sql(True)


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def cep_single(spark: SparkSession, folder: str) -> DataFrame:
    return P.single(_readings(spark, folder), P.HIGH)


def cep_conditions(spark: SparkSession, folder: str) -> DataFrame:
    # Conditions combine left to right: (A and vc > 100) or B.
    return P.single(_readings(spark, folder), f"({P.HIGH} AND vc > 100) OR {P.LOW}")


def cep_times(spark: SparkSession, folder: str) -> DataFrame:
    return P.times(_readings(spark, folder), 2)


def cep_times_range(spark: SparkSession, folder: str) -> DataFrame:
    return P.times_range(_readings(spark, folder), 2, 3)


def cep_one_or_more(spark: SparkSession, folder: str) -> DataFrame:
    return P.runs_within(_readings(spark, folder), 1, 10000)


def cep_times_or_more(spark: SparkSession, folder: str) -> DataFrame:
    return P.runs_within(_readings(spark, folder), 2, 10000)


def cep_until(spark: SparkSession, folder: str) -> DataFrame:
    return P.runs_within(_readings(spark, folder), 2, 10000, stop=P.OVERFLOW)


def cep_combinations(spark: SparkSession, folder: str) -> DataFrame:
    return P.pairs_within(_readings(spark, folder), P.HIGH, P.HIGH, 10000)


def cep_next(spark: SparkSession, folder: str) -> DataFrame:
    return P.loop_then_next(_readings(spark, folder), 2, 3).select("sensor_id", "seqs")


def cep_greedy(spark: SparkSession, folder: str) -> DataFrame:
    return P.loop_then_next(_readings(spark, folder), 2, 3, next_excludes_loop=True).select("sensor_id", "seqs")


def cep_followed_by(spark: SparkSession, folder: str) -> DataFrame:
    return P.followed_by(_readings(spark, folder), P.HIGH, P.LOW)


def cep_followed_by_any(spark: SparkSession, folder: str) -> DataFrame:
    return P.pairs_within(_readings(spark, folder), P.HIGH, P.LOW, 10000)


def cep_not_followed_by(spark: SparkSession, folder: str) -> DataFrame:
    return P.not_followed_then(_readings(spark, folder), P.HIGH, P.LOW, P.HIGH)


def cep_select(spark: SparkSession, folder: str) -> DataFrame:
    """cep_next matches projected from their stage-to-readings map."""
    m = P.loop_then_next(_readings(spark, folder), 2, 3)
    stages = F.create_map(F.lit("loop"), F.col("_loop_vc"), F.lit("next"), F.array("_next_vc"))
    return m.select("sensor_id", "seqs", stages.alias("stages"))


CEP_ACROSS_SENSORS_SQL = _ON_TIME + """,
nb AS (SELECT *, first_value(CASE WHEN sensor_id = 'sensor_2' THEN seq END IGNORE NULLS) OVER (
         ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b FROM allr)
SELECT [seq, b] AS seqs FROM nb WHERE sensor_id = 'sensor_1' AND b IS NOT NULL
"""


def cep_across_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor_1 reading with the next sensor_2 reading, all sensors merged into one series."""
    return P.followed_by(_readings(spark, folder), "sensor_id = 'sensor_1'", "sensor_id = 'sensor_2'", keys=()).select("seqs")
