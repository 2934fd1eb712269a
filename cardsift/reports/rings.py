"""Graph reports on cards connected by shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.measures import is_fraud
from cardsift.operators.graph import Memberships, connected_members, shortest_distances
from cardsift.operators.lookup import Measured, join_lookup
from cardsift.session import checkpointed


def card_devices(export: DataFrame, identity: DataFrame) -> Memberships:
    """Build a bipartite graph of cards (members) and device fingerprints (hubs), linked by transaction ID."""
    cards = export.select("transactionid", "card1").toDF("occasion", "member")
    devices = identity.select("transactionid", "id_02").toDF("occasion", "hub")
    return Memberships.from_occasions(cards.dropna(), devices.dropna())


def card_device_rings(export: DataFrame, identity: DataFrame) -> DataFrame:
    """Return the ring ID, ring size and ring's fraud card count for each card that used a device.

    A ring is a connected component, identified by its lowest card ID.
    """
    components = connected_members(card_devices(export, identity))
    cards = checkpointed(
        components.join(
            _fraud_cards(export).withColumn("hit", F.lit(True)), "member", "left"
        )
    )
    rings = cards.groupBy("component").agg(
        F.min("member").alias("ring_id"),
        F.count("*").alias("ring_cards"),
        F.count("hit").alias("ring_fraud_cards"),
    )
    return join_lookup(cards, Measured.of(rings), ["component"], "inner").select(
        F.col("member").alias("card1"), "ring_id", "ring_cards", "ring_fraud_cards"
    )


def card_fraud_distance(export: DataFrame, identity: DataFrame) -> DataFrame:
    """For each card that used a device, return the nearest known fraud card and its distance in shared-device hops."""
    graph = card_devices(export, identity)
    distances = shortest_distances(
        graph, graph.members().join(_fraud_cards(export), "member")
    )
    return (
        graph.members()
        .join(distances, "member", "left")
        .toDF("card1", "hops", "nearest_fraud_card")
    )


def _fraud_cards(export: DataFrame) -> DataFrame:
    return export.filter(is_fraud()).select(F.col("card1").alias("member")).distinct()
