"""Communities of users and places, by label propagation that climbs bipartite modularity.

See Barber and Clark, "Detecting network communities by propagating labels under constraints" (2009).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.operators.blocks import UserBlocks, user_blocks
from dinemart.operators.joins import join_lookup
from dinemart.operators.ranking import first_per_group
from dinemart.session import materialise, release_materialised

MIN_MODULARITY_GAIN = 0.005


class Communities(NamedTuple):
    """``user_id`` and ``place_id``, each with a ``label``, its ``degree`` and its links ``inside`` the label."""

    users: DataFrame
    places: DataFrame


def find_communities(links: DataFrame) -> Communities:
    """Label both ends of the distinct ``user_id``-``place_id`` links, which are read several times.

    Users and places take turns to adopt the label that most of their links lead to, less the links
    that chance alone would lead there. That allowance keeps a place that everyone visits from
    joining all communities into one. Each turn costs one pass over the links and can only raise the
    modularity; the turns end when they no longer raise it much. The links stay where they are, in
    blocks of users. Users' votes are counted there, so only labels and places' votes are shuffled.
    """
    link_count = links.count()
    degree = F.count("*").alias("degree")
    inside = F.count("*").alias("inside")

    def adopt(votes: DataFrame, end: str, group: Sequence[str]) -> DataFrame:
        gain = F.col("inside") - F.col("degree") * (F.col("mass") / link_count)
        best = first_per_group(
            votes.withColumn("gain", gain), group, [F.desc("gain"), "label"]
        )
        return materialise(best.select("label", end, "degree", "inside", "gain"))

    def turn_of_places(users: DataFrame) -> DataFrame:
        masses = _label_volumes(users)
        votes = (
            blocks.joined(users=users.select("user_id", "label"))
            .groupBy("place_id", "label")
            .agg(inside)
        )
        weighed = join_lookup(
            join_lookup(votes, masses, "label"), place_degrees, "place_id"
        )
        places = adopt(weighed, "place_id", ["place_id"])
        release_materialised(masses)
        return places

    def turn_of_users(places: DataFrame) -> DataFrame:
        masses = _label_volumes(places)
        offers = join_lookup(places.select("place_id", "label"), masses, "label")
        offered = blocks.joined(
            users=blocks.links.groupBy(*blocks.per_user).agg(degree), places=offers
        )
        votes = offered.groupBy(*blocks.per_user, "degree", "label", "mass").agg(inside)
        users = adopt(votes, "user_id", blocks.per_user)
        release_materialised(masses)
        return users

    with user_blocks(links) as blocks:
        place_degrees = materialise(blocks.links.groupBy("place_id").agg(degree))
        users, modularity = _initial_user_labels(blocks, place_degrees), -1.0
        while True:
            places = turn_of_places(users)
            release_materialised(users)
            users = turn_of_users(places)
            before, modularity = modularity, (
                users.agg(F.sum("gain")).first()[0] or 0
            ) / max(link_count, 1)
            if modularity - before < MIN_MODULARITY_GAIN:
                break
            release_materialised(places)
    release_materialised(place_degrees)
    return Communities(users.drop("gain"), places.drop("gain"))


def _initial_user_labels(blocks: UserBlocks, place_degrees: DataFrame) -> DataFrame:
    """Give each user the id of one of their places, by a lottery that all users share.

    Users of one area then start with few different labels. A busy place draws a worse ticket.
    """
    ticket = (F.xxhash64("place_id") / 2.0**64 + 0.5) * F.col("degree")
    winner = F.min(F.struct(ticket, "place_id"))["place_id"]
    drawn = blocks.joined(places=place_degrees).groupBy(*blocks.per_user)
    return materialise(
        drawn.agg(winner.alias("label"), F.count("*").alias("degree"))[
            "user_id", "label", "degree"
        ]
    )


def _label_volumes(labelled: DataFrame) -> DataFrame:
    """The links of each label. With their true size known, few masses are broadcast to the rows that need them."""
    return materialise(labelled.groupBy("label").agg(F.sum("degree").alias("mass")))
