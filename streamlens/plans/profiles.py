"""One-to-one timed join of the gender and age profile streams, and the
follower graph's exact distinct counts.

Join rule (per user, rows of both sides in ts order, genders first at equal
ts; at most one pending row per side; timeout 30 s): for each row, pending
rows more than 30 s older expire; then the row pairs with the other side's
pending row, or is a duplicate if its own side already has one pending, or
becomes pending.  Rows still pending at the end expire.  The rule is a
sequential state machine per user, run as a sorted fold
(``operators.fold``), which emits joined pairs, expired rows and
duplicates in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.fold import fold_sorted
from streamlens.operators.sessions import with_session
from streamlens.operators.timed_join import timed_join as join_in_time
from streamlens.sources.tables import read_table

TIMEOUT_S = 30
SIDES = ("genders", "ages")
OUTCOME_SCHEMA = ("kind string, user_id long, gender string, age int, gender_ts timestamp, "
                  "age_ts timestamp, source string, ts timestamp, pending_ts timestamp")


def _profile_rows(genders: DataFrame, ages: DataFrame) -> DataFrame:
    g = genders.select("user_id", "ts", F.lit(0).alias("side"), "gender", F.lit(None).cast("int").alias("age"))
    a = ages.select("user_id", "ts", F.lit(1).alias("side"), F.lit(None).cast("string").alias("gender"), "age")
    return g.unionByName(a)


def join_outcomes(genders: DataFrame, ages: DataFrame, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """All outcomes of the timed join: kind 'pair', 'expired' or 'duplicate'."""
    import pandas as pd
    limit = pd.Timedelta(seconds=timeout_s)

    def expired(row, user):
        return {"kind": "expired", "user_id": user, "source": SIDES[row["side"]], "ts": row["ts"]}

    def step(pending, row):
        out = []
        for side in (0, 1):
            p = pending[side]
            if p is not None and row["ts"] - p["ts"] > limit:
                out.append(expired(p, row["user_id"]))
                pending[side] = None
        side, other = row["side"], 1 - row["side"]
        if pending[other] is not None:
            g, a = (row, pending[other]) if side == 0 else (pending[other], row)
            out.append({"kind": "pair", "user_id": row["user_id"], "gender": g["gender"], "age": a["age"],
                        "gender_ts": g["ts"], "age_ts": a["ts"]})
            pending[other] = None
        elif pending[side] is not None:
            out.append({"kind": "duplicate", "user_id": row["user_id"], "source": SIDES[side],
                        "ts": row["ts"], "pending_ts": pending[side]["ts"]})
        else:
            pending[side] = row
        return out

    def finish(pending, key):
        return [expired(p, key[0]) for p in pending if p is not None]

    rows = _profile_rows(genders, ages)
    # Nothing stays pending over a gap longer than the timeout, so a busy user's rows are cut there.
    cut = with_session(rows.where("user_id is not null"), ["user_id"], timeout_s)
    return fold_sorted(cut, ["user_id", "session"], ["ts", "side", "gender", "age"],
                       lambda: [None, None], step, finish, OUTCOME_SCHEMA)


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_outcomes(read_table(spark, tables_dir, "genders"), read_table(spark, tables_dir, "ages"))


def join_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender and age joined one-to-one per user within 30 seconds."""
    return _outcomes(spark, tables_dir).where(F.col("kind") == "pair").select(
        "user_id", "gender", "age", "gender_ts", "age_ts")


def join_expired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile rows whose partner did not arrive within the timeout."""
    return _outcomes(spark, tables_dir).where(F.col("kind") == "expired").select("source", "user_id", "ts")


def join_duplicate_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows sent again by one side while its earlier row was still pending."""
    return _outcomes(spark, tables_dir).where(F.col("kind") == "duplicate").select(
        "source", "user_id", "ts", "pending_ts")


def distinct_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct followers of each account.

    Spark plans this as a two-stage distinct: (user_id, follower_id) pairs
    are de-duplicated with partial aggregation first, so an account followed
    from everywhere is spread over many tasks before the final count.
    """
    follows = read_table(spark, tables_dir, "follows")
    return follows.groupBy("user_id").agg(F.count_distinct("follower_id").alias("followers"))


def timed_join(spark: SparkSession, tables_dir: str, timeout_s: int = 120) -> DataFrame:
    """Genders, ages and posts joined one-to-one per user when all three arrive within the timeout."""
    posts = read_table(spark, tables_dir, "posts").select("user_id", "post_id", "ts").distinct()
    streams = {"genders": read_table(spark, tables_dir, "genders"), "ages": read_table(spark, tables_dir, "ages"), "posts": posts}
    return join_in_time(streams, ["user_id", "gender", "age", "post_id"], timeout_s)
