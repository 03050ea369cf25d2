"""Contact lists of the gateways: directory, sender index and contact searches.

Searches take the *first* contact (lowest position) that matches, while the
sender index takes the *last* one for a shared key prefix.

The two substring searches are written as equi-joins so that they never
compare every search with every contact of a gateway:

* key-prefix search: each contact key is cut to the lengths that search keys
  have, and the search key is looked up among these prefixes;
* name search: each contact name is expanded into its substrings of one to
  four characters, which answer short searches at once.  A longer search is
  compared only with the names that have the rarest of its four-character
  parts, so many names with one beginning do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshlake.functions.text import is_blank, strip_ws
from meshlake.operators.joins import multiplied

GRAM = 4


def contact_rows(contacts: DataFrame) -> DataFrame:
    """Contact snapshots hold each (gateway_id, position) once, so no de-duplication is needed."""
    return contacts


def contact_key() -> F.Column:
    """A contact's public key, or its id where it has none."""
    return F.when(F.coalesce("public_key", F.lit("")) != "", F.col("public_key")).otherwise(F.col("contact_id"))


def contact_directory(contacts: DataFrame) -> DataFrame:
    """One numbered row per contact with display defaults and location."""
    c = contact_rows(contacts)
    has_loc = F.col("adv_lat").isNotNull() & F.col("adv_lon").isNotNull()
    key = contact_key()
    return c.select(
        "gateway_id", "position",
        F.row_number().over(Window.partitionBy("gateway_id").orderBy("position")).cast("int").alias("number"),
        F.when(F.coalesce(F.col("adv_name"), F.lit("")) != "", F.col("adv_name"))
         .otherwise(F.lit("Unknown")).alias("name"),
        key.alias("key"),
        F.substring(key, 1, 12).alias("prefix"),
        F.when(has_loc, F.col("adv_lat")).alias("lat"),
        F.when(has_loc, F.col("adv_lon")).alias("lon"),
        "snr", "last_seen")


def key_prefix(key) -> F.Column:
    """Lower-cased first 12 characters of a public key: how senders are addressed."""
    return F.lower(F.substring(key, 1, 12))


def contact_prefix_index(contacts: DataFrame) -> DataFrame:
    """One sender name per (gateway, lower-case key prefix); the highest position wins."""
    c = contact_rows(contacts).filter(
        (F.coalesce(F.col("public_key"), F.lit("")) != "") & (F.coalesce(F.col("adv_name"), F.lit("")) != ""))
    return (c.groupBy("gateway_id", key_prefix(F.col("public_key")).alias("prefix"))
             .agg(F.max_by("adv_name", "position").alias("name")))


def contact_prefix_collisions(contacts: DataFrame) -> DataFrame:
    """Key prefixes shared by several contacts of a gateway, with the name the index picks."""
    c = (contact_rows(contacts)
         .filter(F.coalesce(F.col("public_key"), F.lit("")) != "")
         .withColumn("prefix", key_prefix(F.col("public_key"))))
    groups = (c.groupBy("gateway_id", "prefix")
               .agg(F.count(F.lit(1)).alias("contacts"),
                    F.array_sort(F.collect_list(F.struct("position", F.coalesce("adv_name", F.lit("")).alias("n"))))
                     .alias("_named"))
               .filter(F.col("contacts") >= 2))
    index = contact_prefix_index(contacts).withColumnRenamed("name", "chosen")
    return (groups.join(index, ["gateway_id", "prefix"], "left")
                  .select("gateway_id", "prefix", "contacts",
                          F.transform("_named", lambda x: x["n"]).alias("names"), "chosen"))


def _substrings(text, length: int) -> F.Column:
    """All distinct substrings of a length; none if the text is shorter."""
    last = F.length(text) - length + 1
    return F.when(last > 0, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.substring(text, i, length)))).otherwise(F.array())


def first_by_name(searches: DataFrame, contacts: DataFrame, text_col: str) -> DataFrame:
    """Adds ``position``: lowest-position contact of the gateway whose name contains the text.

    Case is ignored; contacts with an empty name never match.  The text must
    be non-empty (others get null).
    """
    place = ["gateway_id", "_gram"]
    names = (contact_rows(contacts).filter(F.col("adv_name") != "")
             .groupBy("gateway_id", F.lower("adv_name").alias("_name")).agg(F.min("position").alias("position")))
    parts = F.flatten(F.array(*(_substrings(F.col("_name"), k) for k in range(1, GRAM + 1))))
    grams = names.withColumn("_gram", F.explode(parts))
    known = grams.groupBy(*place).agg(F.count(F.lit(1)).alias("_names"), F.min("position").alias("_first"))

    s = searches.withColumn("_t", F.lower(F.col(text_col)))
    text = F.col("_t")
    own = F.when(F.length(text) > GRAM, _substrings(text, GRAM)).otherwise(F.array(text))
    looked_up = s.filter(text != "").select("gateway_id", "_t").distinct().withColumn("_gram", F.explode(own))
    # A text with a part that no name has counts as found nowhere: that part is its rarest.
    rarest = (looked_up.join(multiplied(known), place, "left").groupBy("gateway_id", "_t")
              .agg(F.min(F.struct(F.coalesce("_names", F.lit(0)).alias("names"), "_gram", "_first")).alias("_rarest"))
              .filter("_rarest.names > 0").select("gateway_id", "_t", "_rarest._gram", "_rarest._first"))
    short = rarest.filter(F.length(text) <= GRAM).select("gateway_id", "_t", F.col("_first").alias("position"))
    long = (rarest.filter(F.length(text) > GRAM).drop("_first").join(multiplied(grams), place)
            .filter(F.col("_name").contains(text)).groupBy("gateway_id", "_t").agg(F.min("position").alias("position")))
    return s.join(short.unionByName(long), ["gateway_id", "_t"], "left").drop("_t")


def first_by_key_prefix(searches: DataFrame, contacts: DataFrame, key_col: str) -> DataFrame:
    """Adds ``position``: lowest-position contact whose public key starts with the key, ignoring case.

    Contact keys are cut only to the lengths that search keys have (a scalar
    subquery), so searches for whole keys make one row per contact.
    """
    lengths = searches.select(F.collect_set(F.length(F.lower(F.col(key_col))))).scalar()
    prefixes = (contact_rows(contacts)
                .filter(F.col("public_key").isNotNull())
                .select("gateway_id", "position", F.lower(F.col("public_key")).alias("_lk"), lengths.alias("_lengths"))
                .withColumn("_n", F.explode("_lengths")).filter(F.col("_n") <= F.length("_lk")))
    first = (prefixes.groupBy("gateway_id", F.substring(F.col("_lk"), F.lit(1), F.col("_n")).alias("_p"))
             .agg(F.min("position").alias("position")))
    s = searches.withColumn("_p", F.lower(F.col(key_col)))
    return s.join(multiplied(first), ["gateway_id", "_p"], "left").drop("_p")


def name_searches(contacts: DataFrame) -> DataFrame:
    """Searches made from contact names: the lower-cased first four characters."""
    return (contact_rows(contacts)
            .filter(F.coalesce(F.col("adv_name"), F.lit("")) != "")
            .select("gateway_id", F.lower(F.substring("adv_name", 1, 4)).alias("search"))
            .distinct())


def contact_by_name(searches: DataFrame, contacts: DataFrame) -> DataFrame:
    return first_by_name(searches, contacts, "search").select("gateway_id", "search", "position")


def contact_by_key_prefix(searches: DataFrame, contacts: DataFrame) -> DataFrame:
    return first_by_key_prefix(searches, contacts, "public_key").select("gateway_id", "public_key",
                                                                        "position")


def contact_resolve(targets: DataFrame, contacts: DataFrame) -> DataFrame:
    """Find each target's contact by name first, then by key.

    ``targets`` needs ``gateway_id``, ``name`` and ``public_key``.  Adds
    ``outcome`` ('invalid', 'not_found', 'by_name', 'by_key') and ``position``.
    """
    t = (targets.withColumn("_name", strip_ws(F.col("name")))
                .withColumn("_key", strip_ws(F.col("public_key"))))
    t = first_by_name(t, contacts, "_name").withColumnRenamed("position", "_by_name")
    t = t.withColumn("_key_search", F.when(F.coalesce(F.col("_key"), F.lit("")) != "", F.col("_key")))
    t = first_by_key_prefix(t, contacts, "_key_search").withColumnRenamed("position", "_by_key")
    no_name = F.coalesce(F.col("_name"), F.lit("")) == ""
    no_key = F.coalesce(F.col("_key"), F.lit("")) == ""
    by_name = F.when(~no_name, F.col("_by_name"))
    by_key = F.when(~no_key, F.col("_by_key"))
    outcome = (F.when(no_name & no_key, F.lit("invalid"))
                .when(by_name.isNotNull(), F.lit("by_name"))
                .when(by_key.isNotNull(), F.lit("by_key"))
                .otherwise(F.lit("not_found")))
    return (t.withColumn("outcome", outcome)
             .withColumn("position", F.coalesce(by_name, by_key))
             .drop("_name", "_key", "_by_name", "_by_key", "_key_search"))


def node_map(contacts: DataFrame) -> DataFrame:
    """Every node of the mesh once, from the contact lists of all gateways.

    Keys are compared ignoring case.  Name and place come each from the newest contact that has
    one; the best gateway is the one that hears the node with the greatest signal-to-noise ratio.
    """
    # Struct fields compare in turn, and null is the least of all.
    lowest_first = [-F.col("gateway_id"), -F.col("position")]
    newest = F.struct("last_seen", *lowest_first)
    has_place = F.col("adv_lat").isNotNull() & F.col("adv_lon").isNotNull()
    heard = F.col("snr").isNotNull() & ~F.isnan("snr")
    nodes = (contact_rows(contacts).withColumn("node_key", F.lower(contact_key())).filter("node_key <> ''")
             .groupBy("node_key").agg(
                 F.max_by("adv_name", F.when(~is_blank(F.col("adv_name")), newest)).alias("name"),
                 F.max_by(F.struct("adv_lat", "adv_lon"), F.when(has_place, newest)).alias("_place"),
                 F.count_distinct("gateway_id").alias("gateways"), F.max("last_seen").alias("last_seen"),
                 F.max_by("gateway_id", F.when(heard, F.struct("snr", *lowest_first))).alias("best_gateway_id")))
    return nodes.select("node_key", "name", F.col("_place.adv_lat").alias("lat"), F.col("_place.adv_lon").alias("lon"),
                        "gateways", "last_seen", "best_gateway_id")
