"""Entity resolution for addresses, households and people."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_to_zero
from tillhouse.model.store import (
    ADDRESS,
    CUSTOMER,
    CUSTOMER_ADDRESSES,
    CUSTOMER_EXTRACTS,
    SALE,
)
from tillhouse.operators.components import group_by_shared_values
from tillhouse.operators.merge import union_all
from tillhouse.operators.skew import aggregate_for_skew_join
from tillhouse.session import materialise
from tillhouse.sources.tables import Tables

_ADDRESS_TEXT_COLUMNS = ("country", "state", "town", "zip", "address_line")

# Exclude pickup points from matching because unrelated customers share them.
_IS_PRIVATE = "address_type != 'pickup'"

# Compare phone numbers by their trailing digits to ignore country and trunk prefixes.
_PHONE_DIGITS = 9
_MIN_PHONE_DIGITS = 6

# In shorter surnames, a one-letter difference is more likely a different name than a typo.
_MIN_FUZZY_SURNAME_LENGTH = 5

# Accented Latin letters and their ASCII equivalents.
_ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiinoooooouuuuyy"


def duplicate_addresses(source: Tables) -> DataFrame:
    """Return each duplicate address with its surviving (lowest) id and the number of orders a merge would reassign."""
    order_counts = (
        source.read(SALE).groupBy("address_id").agg(F.count("*").alias("order_count"))
    )
    return (
        _with_surviving_address_id(source.read(ADDRESS))
        .filter("address_id != surviving_address_id")
        .join(order_counts, "address_id", "left")
        .withColumns(coalesce_to_zero("order_count"))
    )


def assign_households(source: Tables) -> DataFrame:
    """Assign each customer to a household: a connected component of accounts linked by shared address ids."""
    customers = source.read(CUSTOMER)
    address_links = materialise(
        _customer_address_links(customers, source)
        .join(customers, "customer_id", "left_semi")
        .join(source.read(ADDRESS).filter(_IS_PRIVATE), "address_id", "left_semi")
    )
    households = group_by_shared_values(
        customers.select("customer_id"), address_links, "customer_id", "address_id"
    )
    return households.toDF("customer_id", "household_id", "household_size")


def resolve_identities(source: Tables) -> DataFrame:
    """Return each account's ``person_id``, that person's ``account_count`` and the matched rules (``matched_on``).

    Accounts resolve to one person if these rules link them transitively, on current or historical attributes:

    ``email``
        the same email address, ignoring case and a ``+tag``.
    ``name_and_phone``, ``name_and_address``
        the same name, however it is split, ordered or accented and with up to one typo in the surname,
        together with the same phone number or the same private address.
    ``renamed``
        the same first name, phone number and address, regardless of surname.

    A name, phone number or address alone never matches, so namesakes and relatives are not merged. Each rule is
    an equality on a derived match key, which avoids pairwise comparisons even for very common names.
    """
    match_keys = materialise(
        _build_match_keys(_build_profiles(source), source).distinct()
    )
    shared_keys = materialise(_shared(match_keys, "match_key"))
    matched_rules = shared_keys.groupBy("customer_id").agg(
        F.expr("array_join(array_sort(collect_set(rule)), ',')")
    )
    return (
        group_by_shared_values(
            source.read(CUSTOMER).select("customer_id"),
            shared_keys,
            "customer_id",
            "match_key",
        )
        .join(matched_rules, "customer_id", "left")
        .toDF("customer_id", "person_id", "account_count", "matched_on")
    )


def _build_profiles(source: Tables) -> DataFrame:
    """Return each account's normalised attributes, with one row per current or historical version."""
    customers = source.read(CUSTOMER)
    columns = [
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "telephone",
        "default_address_id",
    ]
    history = source.read(CUSTOMER_EXTRACTS).join(customers, "customer_id", "left_semi")
    versions = (
        customers.select(*columns).unionByName(history.select(*columns)).distinct()
    )
    return materialise(
        versions.select(
            "customer_id",
            "default_address_id",
            _normalise_name("first_name").alias("given"),
            _normalise_name("last_name").alias("surname"),
            _normalise_email("email").alias("mailbox"),
            _normalise_phone("telephone").alias("phone"),
        )
    )


def _build_match_keys(profiles: DataFrame, source: Tables) -> DataFrame:
    """Build ``customer_id, rule, match_key`` rows. Two accounts match on a rule if they share one of its keys.

    Names have many variants, so they are exploded only for profiles with a shared phone number or address.
    """
    private_addresses = _with_surviving_address_id(
        source.read(ADDRESS).filter(_IS_PRIVATE)
    )
    address_links = _customer_address_links(profiles, source).join(
        private_addresses, "address_id"
    )
    address_links = materialise(
        address_links.selectExpr(
            "customer_id", "surviving_address_id AS home"
        ).distinct()
    )
    shared_address_profiles = profiles.join(
        materialise(_shared(address_links, "home")), "customer_id"
    )
    shared_phone_profiles = _shared(profiles, "phone")

    def explode_name_variants(df: DataFrame) -> DataFrame:
        return df.withColumn("name", F.explode(_name_variants())).filter("name != ''")

    def build_rule_keys(rule: str, df: DataFrame, *columns: str) -> DataFrame:
        key = F.concat_ws("|", F.lit(rule), *columns)
        return df.dropna(subset=columns).select(
            "customer_id", F.lit(rule).alias("rule"), key.alias("match_key")
        )

    return union_all(
        [
            build_rule_keys("email", profiles, "mailbox"),
            build_rule_keys(
                "name_and_phone",
                explode_name_variants(shared_phone_profiles),
                "name",
                "phone",
            ),
            build_rule_keys(
                "name_and_address",
                explode_name_variants(shared_address_profiles),
                "name",
                "home",
            ),
            build_rule_keys(
                "renamed",
                shared_address_profiles.filter("given != ''"),
                "given",
                "phone",
                "home",
            ),
        ]
    )


def _shared(df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose ``column`` value is shared by more than one account."""
    flagged_values = aggregate_for_skew_join(
        df, [column], F.expr("min(customer_id) != max(customer_id) AS is_shared")
    )
    return df.join(flagged_values.filter("is_shared"), column, "left_semi")


def _with_surviving_address_id(addresses: DataFrame) -> DataFrame:
    """Return each ``address_id`` with the lowest id and the count of addresses that have the same normalised text."""
    normalised = addresses.select("address_id", _place().alias("place"))
    groups = aggregate_for_skew_join(
        normalised,
        ["place"],
        F.min("address_id").alias("surviving_address_id"),
        F.count("*").alias("group_size"),
    )
    return normalised.join(groups.filter("group_size > 1"), "place", "left").selectExpr(
        "address_id",
        "coalesce(surviving_address_id, address_id) AS surviving_address_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _customer_address_links(customers: DataFrame, source: Tables) -> DataFrame:
    default_addresses = customers.selectExpr(
        "customer_id", "default_address_id AS address_id"
    )
    return default_addresses.unionByName(source.read(CUSTOMER_ADDRESSES))


def _place() -> Column:
    """Return a struct of the trimmed, lowercased address fields."""
    return F.expr(
        f"struct({', '.join(f'lower(trim({column})) AS {column}' for column in _ADDRESS_TEXT_COLUMNS)})"
    )


def _normalise_name(column: str) -> Column:
    return F.translate(
        F.regexp_replace(F.lower(column), r"[^\p{L}\p{N}]", ""),
        _ACCENTED_CHARS,
        _UNACCENTED_CHARS,
    )


def _normalise_email(column: str) -> Column:
    return F.when(
        F.col(column).rlike(r"\S@\S"),
        F.regexp_replace(F.lower(F.trim(column)), r"(?<=.)\+[^@]*@", "@"),
    )


def _normalise_phone(column: str) -> Column:
    """Return the phone number's trailing digits, or null if it is too short or a placeholder (one repeated digit)."""
    digits = F.right(F.regexp_replace(column, "[^0-9]", ""), F.lit(_PHONE_DIGITS))
    return F.when(
        (F.length(digits) >= _MIN_PHONE_DIGITS) & ~digits.rlike(r"^(.)\1*$"), digits
    )


def _name_variants() -> Column:
    """Return the full name in both orders, plus a variant for each single-character deletion from a long surname.

    Two surnames that differ by one insertion, substitution or transposition share such a variant.
    """
    deletion_variants = "transform(sequence(1, length(surname)), i -> given || overlay(surname, '', i, 1))"
    fuzzy_variants = f"IF(length(surname) >= {_MIN_FUZZY_SURNAME_LENGTH}, {deletion_variants}, array())"
    return F.expr(
        f"array_union(array(given || surname, surname || given), {fuzzy_variants})"
    )
