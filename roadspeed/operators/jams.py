"""Traffic jams as connected sets of congested monitor-minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONGESTED_BELOW = 20


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it is connected to: ``node``, ``component``.

    ``links`` holds pairs ``a``, ``b`` of any ordered type.  Every node hands
    the smallest node it knows to its larger and then to its smaller
    neighbours, until nothing changes; long chains take few passes, and a node
    may have any number of links.  Each pass is stored with ``checkpoint()``.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.unionAll(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upper = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = upper.groupBy("a").agg(F.min("b").alias("m"))
        lower = upper.join(least, "a").where("b <> m").select("b", "m")
        links = lower.unionAll(least).toDF("a", "b").distinct().checkpoint()
    return links.toDF("node", "component")


def congested_episodes(summary: DataFrame) -> DataFrame:
    """The congested cells, each with its ``episode``: the monitor's run of congested minutes it is in.

    An episode is named by its first minute and monitor.
    """
    order = Window.partitionBy("monitor_id").orderBy("minute")
    number = F.unix_seconds("minute") / 60 - F.row_number().over(order)
    return (
        summary.where(F.col("avg_speed") < CONGESTED_BELOW)
        .select("monitor_id", "minute", number.alias("run"))
        .withColumn("start", F.min("minute").over(Window.partitionBy("monitor_id", "run")))
        .select("monitor_id", "minute", F.struct("start", "monitor_id").alias("episode"))
        .checkpoint()
    )


def linked_monitors(links: DataFrame) -> DataFrame:
    """Each monitor with every other one it is linked to in either direction: ``monitor_id``, ``other_id``."""
    pairs = links.where("target_id <> neighbour_id").select("target_id", "neighbour_id")
    return pairs.union(pairs.select("neighbour_id", "target_id")).distinct().toDF("monitor_id", "other_id")


def trace_jams(summary: DataFrame, links: DataFrame) -> DataFrame:
    """One row per jam: where and when it began, how long and how far it reached.

    ``summary`` is the minute table with avg_speed, ``links`` the neighbour
    lists.  A monitor's consecutive congested minutes form one episode, named by
    its first minute and monitor.  Episodes of linked monitors touch when they
    share a minute or follow each other directly; a jam is a connected set of
    episodes, and the smallest episode's name is where the jam began.
    """
    cells, linked = congested_episodes(summary), linked_monitors(links)
    # A touch in both directions of a link needs looking only at this minute and the next.
    reach = F.explode(F.array(*(F.col("minute") + F.make_dt_interval(mins=F.lit(m)) for m in (0, 1))))
    reached = cells.join(linked, "monitor_id").select(
        F.col("other_id").alias("monitor_id"), reach.alias("minute"), F.col("episode").alias("a"))
    touching = reached.join(cells, ["monitor_id", "minute"]).select("a", F.col("episode").alias("b"))

    episodes = cells.groupBy("episode").agg(F.max("minute").alias("last"), F.count("*").alias("cells"))
    found = episodes.join(components(touching), F.col("episode") == F.col("node"), "left")
    return (
        found.groupBy(F.coalesce("component", "episode").alias("jam"))
        .agg(
            F.max("last").alias("last_minute"),
            F.count_distinct("episode.monitor_id").alias("monitors"),
            F.sum("cells").alias("cells"),
        )
        .select(F.col("jam.start").alias("first_minute"), F.col("jam.monitor_id").alias("first_monitor"),
                "last_minute", "monitors", "cells")
    )


def jam_arrivals(summary: DataFrame, links: DataFrame) -> DataFrame:
    """When each outbreak of congestion arrives at each monitor that it reaches, its own included.

    Congestion moves from a congested cell to the congested cells of the same
    and of linked monitors one minute later; an outbreak is a cell that none
    moves to.  Once in an episode it stays to the end, so only the minute of
    entry matters: each pass moves the entries that the last one made earlier
    over one link, and passes go by links on the way, not by minutes.
    """
    cells, step = congested_episodes(summary), F.make_dt_interval(mins=F.lit(1))
    left = cells.join(linked_monitors(links), "monitor_id").select(
        F.col("other_id").alias("monitor_id"), (F.col("minute") + step).alias("minute"), F.col("episode").alias("a"))
    # Congestion can move from episode a to b so that it arrives in any minute from first to last.
    moves = (
        left.join(cells, ["monitor_id", "minute"])
        .groupBy("a", F.col("episode").alias("b"))
        .agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
        .checkpoint()
    )
    begun = moves.where(F.col("first") == F.col("b.start")).select(F.col("b").alias("episode"))
    outbreaks = cells.select("episode").distinct().join(begun, "episode", "left_anti")
    reached = outbreaks.select(
        F.col("episode").alias("outbreak"), "episode", F.col("episode.start").alias("entry"), F.lit(True).alias("earlier"),
    ).checkpoint()
    while not reached.where("earlier").isEmpty():
        moved = (
            reached.where("earlier")
            .join(moves, (F.col("episode") == F.col("a")) & (F.col("entry") < F.col("last")))
            .select("outbreak", F.col("b").alias("episode"), F.greatest("first", F.col("entry") + step).alias("entry"))
        )
        known = reached.select("outbreak", "episode", "entry", F.col("entry").alias("before"))
        reached = (
            known.unionByName(moved, allowMissingColumns=True)
            .groupBy("outbreak", "episode")
            .agg(F.min("entry").alias("entry"), F.min("before").alias("before"))
            .select("outbreak", "episode", "entry", (F.col("before").isNull() | (F.col("entry") < F.col("before"))).alias("earlier"))
            .checkpoint()
        )
    arrivals = reached.groupBy("outbreak", F.col("episode.monitor_id").alias("monitor_id")).agg(F.min("entry").alias("arrival_minute"))
    return arrivals.select(
        F.col("outbreak.monitor_id").alias("origin_monitor"),
        F.col("outbreak.start").alias("outbreak_minute"),
        "monitor_id",
        "arrival_minute",
        F.expr("(unix_seconds(arrival_minute) - unix_seconds(outbreak.start)) div 60").alias("delay_minutes"),
    )
