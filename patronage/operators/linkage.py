"""Grouping records of one person: connected components over shared identifiers.

Nodes (emails, or record profiles) are linked when they share a key (a phone
number, or a normalized name with a phone or an address). Components are
found by iterated minimum-label propagation over the node-key edge list:
each round takes, per key, the smallest label of its nodes and, per node,
the smallest label of its keys, then lets each node jump to its label's own
label, until no label changes. Every round is two partial-aggregated
shuffles and one join over the node labels, and its labels are checkpointed
to the session's shared checkpoint folder, which keeps the plan short and
lets a lost executor's work be recovered from the last round. No pairs of nodes are
ever produced: a key shared by many nodes costs one row per node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.session import checkpoint_root


def split_hot_keys(edges: DataFrame, hot_rows: int = 1000) -> DataFrame:
    """The same links between nodes, with no ``key`` that holds a large share of the edges.

    A key of more than ``hot_rows`` nodes, and more than a thousandth of all edges, is cut into parts by a hash of
    the node; the first node of each part also gets an edge to a key that joins
    the parts. At most a thousand keys can be that large, so their list is broadcast.
    """
    limit = max(hot_rows, edges.count() // 1000)
    hot = edges.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / limit).alias("_parts")).where("_parts > 1")
    if hot.isEmpty():
        return edges
    part = F.pmod(F.xxhash64("node"), F.col("_parts"))
    dealt = edges.join(F.broadcast(hot), "key", "left").select("node", F.struct("key", part.alias("part")).alias("key"))
    joining = F.struct("key.key", F.lit(-1).cast("long").alias("part"))
    first = dealt.where("key.part IS NOT NULL").groupBy("key").agg(F.min("node").alias("node")).select("node", joining.alias("key"))
    return dealt.unionByName(first)


def connected_components(edges: DataFrame, node: str = "node", key: str = "key", hot_rows: int = 1000) -> DataFrame:
    """Component of every node of a node-key edge list: ``node, component`` (its smallest node label).

    Each round propagates the smallest label across shared keys, then lets
    every node jump to its label's own label (labels are node ids of the
    same component). The jump shortens long chains of links exponentially,
    so the number of rounds grows with the logarithm of the longest chain
    rather than with its length. Runs until a round changes no label. Keys of
    very many nodes are split first, so that no task gets a whole one.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct().checkpoint()
    split = split_hot_keys(e, hot_rows)
    e = e if split is e else split.checkpoint()
    labels = e.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        key_min = e.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        proposed = e.join(key_min, "key").groupBy("node").agg(F.min("key_label").alias("proposed"))
        spread = labels.join(proposed, "node", "left").select(
            "node",
            F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("spread"),
            F.col("label").alias("old"),
        )
        # Parents' labels come from the previous round's checkpointed labels, so the
        # jump costs one join against stored data and recomputes nothing.
        parents = labels.select(F.col("node").alias("_parent"), F.col("label").alias("_parent_label"))
        updated = (
            spread.join(parents, spread["spread"] == parents["_parent"], "left")
            .select(
                "node",
                F.least(F.col("spread"), F.coalesce(F.col("_parent_label"), F.col("spread"))).alias("label"),
                "old",
            )
            .withColumn("changed", F.col("label") < F.col("old"))
            .checkpoint()
        )
        labels = updated.select("node", "label")
        if updated.where(F.col("changed")).isEmpty():
            return labels.select(F.col("node").alias(node), F.col("label").alias("component"))


def _shared(edges: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that more than one node has, each with its first and last node."""
    return edges.groupBy(key).agg(F.min("node").alias("_low"), F.max("node").alias("_high")).where("_low < _high")


def link_emails_by_phone(df: DataFrame) -> DataFrame:
    """Group emails (exact values) that share a phone number, transitively.

    Output per email: ``cluster`` (smallest email of its group by code point)
    and ``cluster_size``. An email without a shared phone is a group alone.
    """
    emails = df.where(F.col("email").isNotNull()).select("email").distinct()
    edges = df.where(F.col("email").isNotNull() & F.col("phone_number").isNotNull()).select(
        F.col("email").alias("node"), F.col("phone_number").alias("key")
    )
    # Most phones belong to one email and link nothing.
    comps = connected_components(edges.join(_shared(edges, "key"), "key"))
    clustered = emails.join(comps, emails["email"] == comps["node"], "left").select(
        "email", F.coalesce(F.col("component"), F.col("email")).alias("cluster")
    )
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster").select("email", "cluster", "cluster_size")


# Letters written out before comparing names and addresses: German umlauts and sharp s.
_FOLD = {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss"}
# A vowel followed by the combining diaeresis (U+0308): the decomposed form of an umlaut.
_COMBINING_DIAERESIS = "̈"


def fold_text(c: Column) -> Column:
    """Lower-cased text with composed or decomposed umlauts and sharp s written out."""
    out = F.lower(c)
    for vowel in "aou":
        out = F.replace(out, F.lit(vowel + _COMBINING_DIAERESIS), F.lit(vowel + "e"))
    for src, dst in _FOLD.items():
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def _letters_and_digits(c: Column) -> Column:
    """Folded letters and digits of any script, so punctuation, case and line breaks do not matter."""
    return F.nullif(F.regexp_replace(fold_text(c), r"[^\p{L}\p{M}\p{N}]", ""), F.lit(""))


def _near_spellings(name: Column) -> Column:
    """A folded name, and it with any one letter left out; NULL when the name is missing."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(name)),
        lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))),
    )
    # Without its only letter a name would equal every other name of one letter.
    return F.when(name.isNotNull(), F.array_remove(F.array_distinct(F.concat(F.array(name), shorter)), ""))


def name_keys(written: Column) -> Column:
    """The folded name, and it with any one letter left out; NULL when the name is missing.

    Two names that differ by one letter (wrong, missing or extra) have a key in common.
    """
    return _near_spellings(_letters_and_digits(written))


def _digest(*parts: str | Column) -> Column:
    """Sixteen bytes that stand for the joined texts, so that long ones are not shuffled."""
    return F.unhex(F.md5(F.concat_ws("|", *parts)))


def phone_keys(c: Column) -> Column:
    """The national number, without extension, format and leading zeros; NULL without digits.

    An international number may have a country code of one to three digits,
    so it counts with none to three digits taken off.
    """
    number = F.regexp_replace(c, r"(?i)\s*(x|ext\.?)\s*[0-9]+$", "")
    digits = F.nullif(F.regexp_replace(F.regexp_replace(number, "[^0-9]", ""), "^0+", ""), F.lit(""))
    national = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: F.substring(digits, i, F.length(digits)))
    return F.when(digits.isNotNull(), F.when(F.trim(number).rlike(r"^(\+|00)"), national).otherwise(F.array(digits)))


def _link_similar_names(reached: DataFrame) -> DataFrame:
    """Links ``node, key`` between nodes of one ``contact`` whose ``name`` differs by one letter at most.

    Nodes of one name are linked to the first of them, and only that one is
    compared by its near spellings, where the contact has other names at all.
    """
    alike = reached.groupBy("contact", "name").agg(F.min("node").alias("_low"), F.max("node").alias("_high")).checkpoint()
    same = reached.join(alike.where("_low < _high"), ["contact", "name"]).select("node", F.col("_low").alias("key"))
    several = alike.groupBy("contact").agg(F.count(F.lit(1)).alias("_names")).where("_names > 1").select("contact")
    spelled = (
        alike.join(several, "contact")
        .select(F.col("_low").alias("node"), "contact", F.explode(_near_spellings(F.col("name"))).alias("name"))
        .select("node", _digest("contact", "name").alias("key"))
    ).checkpoint()
    # Similar names share many keys, but one link to the first node of each is enough.
    near = spelled.join(_shared(spelled, "key"), "key").select("node", F.col("_low").alias("key"))
    return same.unionByName(near)


def _match_partial_names(profiles: DataFrame, people: DataFrame, phones: Column, address: Column, email: Column) -> DataFrame:
    """Person of each profile that lacks one part of the name: ``node, partial_person``.

    Such a profile is compared by the part it has, with profiles that share two
    kinds of contact with it. ``people`` (``node, person``) tells who the
    profiles with a full name are. Where several of them fit, the partial name
    doesn't say which one is meant, so it never joins two people.
    """
    others = F.array_compact(F.array(address, email))
    pairs = F.concat(
        F.flatten(F.transform(phones, lambda p: F.transform(others, lambda o: F.concat_ws("|", p, o)))),
        F.array_compact(F.array(F.concat(address, F.lit("|"), email))),
    )
    parts = ["first_name", "last_name"]
    first, last = [_letters_and_digits(F.col(part)) for part in parts]
    reached = (
        profiles.where(first.isNotNull() | last.isNotNull())
        .select("node", first.alias("first_name"), last.alias("last_name"), F.explode(pairs).alias("contact"))
        .withColumn("contact", _digest("contact"))
        .withColumn("full", F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    )
    # Only contacts that a partial name shares with another profile matter, and near spellings only where names differ.
    hashed = {part: F.when(F.col(part).isNotNull(), F.xxhash64(part)) for part in parts}
    common = (
        reached.groupBy("contact")
        .agg(
            F.min("node").alias("_low"),
            F.max("node").alias("_high"),
            F.bool_and("full").alias("_full"),
            *[(F.min(h) < F.max(h)).alias(f"_{part}s") for part, h in hashed.items()],
        )
        .where("_low < _high AND NOT _full")
        .select("contact", *[f"_{part}s" for part in parts])
    )

    def tagged(part: str) -> Column:
        spellings = F.when(F.col(f"_{part}s"), _near_spellings(F.col(part))).otherwise(F.array_compact(F.array(part)))
        return F.coalesce(F.transform(spellings, lambda k: F.concat(F.lit(f"{part}:"), k)), F.array().cast("array<string>"))

    keys = (
        reached.join(common, "contact")
        .join(people, "node")
        .select("node", "full", "person", "contact", F.explode(F.concat(*map(tagged, parts))).alias("name"))
        .select("node", "full", "person", _digest("contact", "name").alias("key"))
    ).checkpoint()
    partial = keys.where(~F.col("full")).select("node", "key")
    groups = connected_components(partial.join(_shared(partial, "key"), "key").select("node", F.col("_low").alias("key")))
    range_of = lambda low, high: [F.min(low).alias("_first"), F.max(high).alias("_last")]
    by_key = keys.where("full").groupBy("key").agg(*range_of("person", "person"))
    fitting = partial.join(by_key, "key").groupBy("node").agg(*range_of("_first", "_last"))
    nodes = partial.select("node").distinct().join(groups, "node", "left").join(fitting, "node", "left")
    nodes = nodes.withColumn("group", F.coalesce("component", "node"))
    of_group = nodes.groupBy("group").agg(F.min("_first").alias("_group_first"), F.max("_last").alias("_group_last"))
    # The one person who fits the group of equal partial names, else the one who fits the profile, else nobody known.
    return nodes.join(of_group, "group").select(
        "node",
        F.when(F.col("_group_first") == F.col("_group_last"), F.col("_group_first"))
        .when(F.col("_first") == F.col("_last"), F.col("_first"))
        .otherwise(F.col("group"))
        .alias("partial_person"),
    )


def match_people(df: DataFrame) -> DataFrame:
    """Group customer profiles that are likely one person, and list groups spanning several emails.

    A profile is a distinct (email, first_name, last_name, phone_number,
    address). Profiles are linked when their full names differ by one letter at
    most and they share a phone number or an address. An email links nobody,
    since a placeholder may serve many people of one name. A profile with
    only a first or a last name is compared by that part, and must share two of
    phone number, address and email; without any name it stays alone. Output: one row
    per profile of every group whose profiles carry more than one email or a
    missing one besides, with ``person_id`` and the profile's row count.
    """
    checkpoint_root(df.sparkSession)
    cols = ["email", "first_name", "last_name", "phone_number", "address"]
    profiles = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    # Profiles feed the links and the output; checkpointing them once to the shared
    # folder keeps the aggregation over the whole table from running again. They are linked by
    # numbers in the order of their ids, which take far less room and name the same first profile on every run.
    profiles = profiles.withColumn("profile_id", F.md5(F.to_json(F.struct(*[F.col(c) for c in cols])))).orderBy("profile_id")
    profiles = profiles.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    tagged = lambda tag, c: F.concat(F.lit(tag), c)
    phones = F.coalesce(F.transform(phone_keys(F.col("phone_number")), lambda p: tagged("p:", p)), F.array().cast("array<string>"))
    address, email = tagged("a:", _letters_and_digits(F.col("address"))), tagged("e:", F.col("email"))
    contacts = F.concat(phones, F.array_compact(F.array(address)))
    full_name = F.when(
        _letters_and_digits(F.col("first_name")).isNotNull() & _letters_and_digits(F.col("last_name")).isNotNull(),
        F.concat("first_name", F.lit(" "), "last_name"),
    )
    reached = (
        profiles.select("node", _letters_and_digits(full_name).alias("name"), F.explode(contacts).alias("contact"))
        .where("name IS NOT NULL")
        .withColumn("contact", _digest("contact"))
    )
    comps = connected_components(_link_similar_names(reached))
    people = profiles.select("node").join(comps, "node", "left").select("node", F.coalesce("component", "node").alias("person"))
    partial = _match_partial_names(profiles, people, phones, address, email)
    grouped = (
        profiles.join(people, "node")
        .join(partial, "node", "left")
        .select(*cols, "rows", F.coalesce("partial_person", "person").alias("person"))
        .checkpoint()
    )
    identity = F.coalesce(F.col("email"), F.lit("\u0000missing"))
    spread = grouped.groupBy("person").agg(F.min(identity).alias("_low"), F.max(identity).alias("_high")).where("_low < _high")
    named = spread.join(profiles.select(F.col("node").alias("person"), F.col("profile_id").alias("person_id")), "person")
    return grouped.join(named, "person").select("person_id", *cols, "rows")
