"""Customer identities: e-mails linked by shared validated phone numbers.

E-mails and phones form a bipartite graph; an identity is a connected
component, named by its smallest e-mail. Components are found by min-label
propagation with DataFrame joins and grouped ``min``: in each round a phone takes
the smallest label of its e-mails, an e-mail the smallest of its phones, and then
its label's own label, which shortens long chains. Rounds stop when no label
changes; the only value brought back to the driver is whether one did.

Each step is written to the shared folder. That keeps lineage short, and lets
Spark split a placeholder number or a very large identity over many tasks: it
divides a skewed join only if both sides are shuffled for that join, which the
result of an aggregation by the same key isn't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit import store
from parcelkit.functions.keys import email_key


def phone_links(master: DataFrame) -> DataFrame:
    """Distinct (email, phone) links of sender and recipient sides."""
    sender = master.select(email_key("email_expediteur").alias("email"),
                           F.col("expediteur_telephone").alias("phone"))
    recipient = master.select(F.col("email_destinataire").alias("email"),
                              F.col("destinataire_telephone").alias("phone"))
    return (sender.unionByName(recipient)
            .filter(F.col("email").isNotNull() & F.col("phone").isNotNull())
            .distinct())


def _spread(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Each phone takes its e-mails' smallest label, each e-mail its phones' smallest."""
    by_phone = store.materialize(edges.join(labels, "email").groupBy("phone").agg(F.min("label").alias("plabel")),
                                 "identity-phones")
    return store.materialize(edges.join(by_phone, "phone").groupBy("email").agg(F.min("plabel").alias("label")),
                             "identity-labels")


def _jump(labels: DataFrame) -> DataFrame:
    """Pointer jumping: each e-mail takes its label's label, which is never larger."""
    own = labels.select(F.col("email").alias("label"), F.col("label").alias("next"))
    return store.materialize(labels.join(own, "label").select("email", F.col("next").alias("label")), "identity-labels")


def connected_labels(links: DataFrame) -> DataFrame:
    """(email, label): smallest e-mail reachable from each linked e-mail."""
    edges = store.materialize(links.select("email", "phone"), "identity-links")
    # a phone's smallest e-mail is the label that the first round would give it
    by_phone = store.materialize(edges.groupBy("phone").agg(F.min("email").alias("plabel")), "identity-phones")
    labels = store.materialize(edges.join(by_phone, "phone").groupBy("email").agg(F.min("plabel").alias("label")),
                               "identity-labels")
    while True:
        nearer = _jump(_spread(edges, labels))
        changed = nearer.join(labels.withColumnRenamed("label", "old"), "email").filter("label != old")
        if changed.isEmpty():
            return labels
        labels = nearer


def identity_groups(master: DataFrame) -> DataFrame:
    """One row per linked e-mail: its identity and the identity's e-mail count."""
    labels = connected_labels(phone_links(master))
    sizes = store.materialize(labels.groupBy("label").agg(F.count("*").alias("emails")), "identity-sizes")
    return labels.join(sizes, "label").select(
        "email", F.col("label").alias("identity"), "emails")
