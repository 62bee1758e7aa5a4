"""Accounts with their sessions and recovery codes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.operators.events import at


def account_overview(users: DataFrame, sessions: DataFrame, codes: DataFrame, instant: _dt.datetime) -> DataFrame:
    """Live sessions of every user at ``instant``, with per-user counts.

    One row for each user and live session; a user without one has a single row
    with no token.  A session is live until it expires, and accepted if its user is
    active.  ``codigos`` counts unused recovery codes and ``sessoes`` live sessions.
    Both are counted before the join, so that neither multiplies the other.
    """
    live = sessions.filter(F.col("expira_em") > at(instant)).select("usuario_id", "token", "expira_em")
    live_counts = live.groupBy("usuario_id").agg(F.count("*").alias("sessoes"))
    unused = codes.filter("usado_em IS NULL").groupBy("usuario_id").agg(F.count("*").alias("codigos"))
    return (users.select(F.col("id").alias("usuario_id"), "usuario", "ativo").join(unused, "usuario_id", "left")
            .join(live_counts, "usuario_id", "left").join(live, "usuario_id", "left")
            .select("usuario_id", "usuario", "token", "expira_em",
                    (F.col("expira_em").isNotNull() & F.coalesce(F.col("ativo") == 1, F.lit(False))).alias("aceita"),
                    F.coalesce("codigos", F.lit(0)).alias("codigos"), F.coalesce("sessoes", F.lit(0)).alias("sessoes")))
