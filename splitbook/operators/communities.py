"""Households among people who share expenses, also where guests or a shared account link many of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitbook.functions.graph import stored
from splitbook.functions.text import participant_list, unicode_strip


def sharing_links(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(names, links)``: everyone named in an entry, and each pair named together (both ways round)."""
    listed = F.coalesce(participant_list(F.col("owed_by")), F.array().cast("array<string>"))
    folded = F.transform(F.array_append(listed, F.col("paid_by")), lambda n: F.lower(unicode_strip(n)))
    people = F.array_sort(F.array_distinct(F.filter(folded, lambda n: n != "")))
    groups = entries.select(people.alias("people")).distinct()
    names = groups.select(F.explode("people").alias("name")).distinct()
    pairs = groups.select("people", F.explode("people").alias("src")).select("src", F.explode("people").alias("dst"))
    return names, pairs.filter("src != dst").distinct()


def _changes(places: DataFrame, links: DataFrame) -> DataFrame:
    """Every change that raises the score: ``gain, name, source, target``.

    A change moves one name to another group, or to none (``target`` is null), or joins
    two whole groups (``name`` is null).
    """
    sizes = places.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    sized = places.join(sizes, "group")
    there = places.select(F.col("name").alias("dst"), F.col("group").alias("target"))
    counts = links.join(there, "dst").groupBy(F.col("src").alias("name"), "target").agg(F.count(F.lit(1)).alias("links"))
    # What a name adds to the score of its own group: links less missing links.
    own = counts.select("name", F.col("target").alias("group"), F.col("links").alias("own_links"))
    members = sized.join(own, ["name", "group"], "left").select(
        "name", F.col("group").alias("source"), F.col("size").alias("source_size"),
        (2 * F.coalesce("own_links", F.lit(0)) - (F.col("size") - 1)).alias("held"),
    )
    target_sizes = sizes.select(F.col("group").alias("target"), F.col("size").alias("target_size"))
    near = stored(counts.join(members, "name").filter("target != source").join(target_sizes, "target"))
    moves = near.select((2 * F.col("links") - F.col("target_size") - F.col("held")).alias("gain"), "name", "source", "target")
    leaving = members.filter("source_size > 1").select((-F.col("held")).alias("gain"), "name", "source", F.lit(None).cast("string").alias("target"))
    joins = near.filter("source < target").groupBy("source", "target").agg(
        (2 * F.sum("links") - F.first("source_size") * F.first("target_size")).alias("gain")
    ).select("gain", F.lit(None).cast("string").alias("name"), "source", "target")
    return moves.unionByName(leaving).unionByName(joins).filter("gain > 0")


def _independent(changes: DataFrame, turn: int) -> DataFrame:
    """Changes that are the best for every group they touch, so all of them can be made at once."""
    order = F.struct("gain", F.xxhash64("name", "source", "target", F.lit(turn)).alias("draw"), "name", "source", "target")
    ranked = changes.select("*", order.alias("order"))
    groups: Column = F.array_compact(F.array("source", "target"))
    touched = ranked.select("order", F.explode(groups).alias("group"), F.size(groups).alias("groups"))
    best = touched.groupBy("group").agg(F.max_by("groups", "order").alias("groups"), F.max("order").alias("order"))
    chosen = best.groupBy("order").agg(F.count(F.lit(1)).alias("first_in"), F.first("groups").alias("groups"))
    return chosen.filter(F.col("first_in") == F.col("groups")).select("order.name", "order.source", "order.target")


def sharing_communities(names: DataFrame, links: DataFrame) -> DataFrame:
    """``username, community_id, size``: a grouping whose score no single change can raise.

    The score counts the linked pairs inside groups less the unlinked ones. In each round
    every group takes part in its best change at most, so gains add up; the best change of
    all is always made, so the rounds end.
    """
    links = stored(links)
    places = stored(names.select("name", F.concat(F.lit("0 "), F.col("name")).alias("group")))
    turn = 0
    while True:
        turn += 1
        chosen = stored(_independent(_changes(places, links), turn))
        if chosen.isEmpty():
            break
        moved = chosen.filter("name IS NOT NULL").select("name", F.coalesce("target", F.concat(F.lit(f"{turn} "), F.col("name"))).alias("moved_to"))
        joined = chosen.filter("name IS NULL").select(F.col("source").alias("group"), F.col("target").alias("joined_to"))
        places = stored(places.join(moved, "name", "left").join(joined, "group", "left").select(
            "name", F.coalesce("moved_to", "joined_to", "group").alias("group")
        ))
    found = places.groupBy("group").agg(F.min("name").alias("community_id"), F.count(F.lit(1)).alias("size"))
    return places.join(found, "group").select(F.col("name").alias("username"), "community_id", "size")
