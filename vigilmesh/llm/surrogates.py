"""Pseudonymize personal data with keyed, format-preserving surrogates using only Spark expressions.

An entity is a kind and a normalized value: digits only for numeric kinds, lowercase otherwise.
Each entity maps to one surrogate across the corpus, which preserves coreference between mentions.
Surrogates are generated character by character from a keyed hash, keeping each character within
its alphabet, and are regenerated if they collide with a real value or another entity's surrogate.
The case and separators of each mention are then applied to its surrogate.
"""

import hmac
from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from vigilmesh.errors import InputError
from vigilmesh.functions.sql import evaluate_once, literal
from vigilmesh.llm.corpus import (
    join_on_digest,
    restore_columns,
    stash_columns,
    text_digest,
)
from vigilmesh.llm.entities import (
    GIVEN_NAMES,
    NUMERIC_ENTITY_TYPES,
    NamePools,
    all_given_names,
    classify_mention,
    preserved_prefix,
    mention_pattern,
    person_name_pattern,
)
from vigilmesh.operators.lookups import lookup_join
from vigilmesh.session import checkpoint

# Maps a character pattern to its replacement alphabet. The first matching pattern takes precedence.
_ALPHABETS = {
    "[0-9]": "0123456789",
    "[aeiou]": "aeiou",
    "[à-æè-ïò-öø-ü]": "áäèéíóöúü",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    "[αάεέηήιίοόυύωώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνπρστφχ",
}
_HEX_ALPHABETS = {"[0-9]": "0123456789", "[a-f]": "abcdef"}
# Suffixes to preserve: top-level domains and gendered surname endings.
_SUFFIX_PATTERNS = {
    "email": r"\.[a-z]+\z",
    "surname": r"(?<=..)(?:[оеё]ва?|ина?|ский|ская|[oe]v[aá]?|sk[ia]|[οηα]ς|ου)\z",
}
# A format may have fewer unused values than entities, so each further attempt adds a character.
_FORMAT_PRESERVING_ATTEMPTS = 8
_IS_NUMERIC = f"array_contains({literal(NUMERIC_ENTITY_TYPES)}, kind)"


def replace_personal_data(
    docs: DataFrame, key: str, given_names: NamePools = GIVEN_NAMES
) -> DataFrame:
    """Pseudonymize ``text`` and add ``n_entities`` (mentions replaced) and ``entity_kinds``.

    Detects email and IP addresses, card, phone and social security numbers, secrets, and names
    that start with one of ``given_names`` or follow a title. Null texts and texts without matches
    are unchanged. Identical texts produce identical results. If two entities generate the same
    surrogate, it is assigned to the one with the smaller value.
    """
    names = all_given_names(given_names)
    if len(set(names)) < len(names) or any(
        len(pool) < 2 for pool in given_names.values()
    ):
        raise InputError(
            "each list needs two given names, and no name may be listed twice"
        )
    mentions = checkpoint(_extract_mentions(docs, given_names))
    surrogates = assign_surrogates(
        mentions.select("kind", "value").distinct(), key, given_names
    )
    replacement = expr(
        f"struct(position, concat(lead, {_apply_mention_format_sql()}) AS text)"
    )
    replaced = lookup_join(mentions, surrogates, ["kind", "value"]).withColumn(
        "new", replacement
    )
    replacements_by_digest = replaced.groupBy("digest").agg(
        expr("sort_array(collect_set(new)).text AS replacements"),
        expr("sort_array(collect_set(kind)) AS kinds"),
    )

    gaps = (
        f"split(text, {mention_pattern(person_name_pattern('text', given_names))}, -1)"
    )
    segments = f"zip_with({gaps}, replacements, (gap, new) -> concat_ws('', gap, new))"
    output_columns = {
        "text": expr(f"IF(replacements IS NULL, text, array_join({segments}, ''))"),
        "n_entities": expr("coalesce(array_size(replacements), 0)"),
        "entity_kinds": expr("coalesce(kinds, array())"),
    }
    return restore_columns(
        join_on_digest(docs, checkpoint(replacements_by_digest), "text"),
        docs,
        output_columns,
    )


def with_surrogate_text(docs: DataFrame, key: str) -> DataFrame:
    """Apply ``replace_personal_data`` without adding columns, updating ``n_chars`` if present."""
    length_columns = ["n_chars"] if "n_chars" in docs.columns else []
    replaced = replace_personal_data(stash_columns(docs, "text", *length_columns), key)
    new_length = expr("IF(n_entities > 0, length(text), n_chars)")
    return restore_columns(
        replaced,
        docs,
        {"text": col("text"), **dict.fromkeys(length_columns, new_length)},
    )


def assign_surrogates(
    entities: DataFrame, key: str, given_names: NamePools = GIVEN_NAMES
) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) row a ``surrogate`` unique within its kind.

    Surrogates never equal a real value in the corpus, except for given names, which are permuted.
    """
    entities = checkpoint(entities)
    mapped_name = f"string(try_element_at({literal(_build_name_mapping(key, given_names))}, value))"
    assigned = entities.where("kind = 'given_name'").selectExpr(
        "*", f"{mapped_name} AS surrogate"
    )
    pending = entities.where("kind != 'given_name'")
    real_values = pending.selectExpr("kind", "value AS surrogate")
    reserved_names = [name.lower() for name in all_given_names(given_names)]
    is_first = expr(
        "row_number() OVER (PARTITION BY kind, surrogate ORDER BY value NULLS FIRST) = 1"
    )

    for attempt in count():
        used_values = real_values.union(assigned.select("kind", "surrogate"))
        candidates = checkpoint(
            _generate_candidates(pending, key, attempt)
            .unionByName(used_values, allowMissingColumns=True)
            .withColumn("is_free", is_first & ~col("surrogate").isin(reserved_names))
            .where("value IS NOT NULL")
        )
        assigned = assigned.union(candidates.where("is_free").drop("is_free"))
        pending = candidates.where("NOT is_free").select("kind", "value")
        if not pending.count():
            return assigned


def _extract_mentions(docs: DataFrame, given_names: NamePools) -> DataFrame:
    matches = f"regexp_extract_all(text, {mention_pattern('names')}, 0)"
    normalized_value = (
        rf"IF({_IS_NUMERIC}, regexp_replace(body, r'\D', ''), lower(body))"
    )
    return (
        docs.selectExpr(
            "text",
            f"{evaluate_once(person_name_pattern('text', given_names))} AS names",
        )
        .selectExpr("text", f"{evaluate_once(matches)} AS mentions")
        .where("array_size(mentions) > 0")
        .select(text_digest(), "mentions")
        .selectExpr("digest", "posexplode(mentions) AS (position, mention)")
        .withColumn("kind", expr(classify_mention("mention", given_names)))
        .withColumn("lead", expr(preserved_prefix("mention", "kind")))
        .withColumn("body", expr("substring(mention, length(lead) + 1)"))
        .withColumn("value", expr(normalized_value))
        .drop("mention")
    )


def _hmac_sha256(key: str, message: str) -> str:
    return hmac.new(key.encode(), message.encode(), "sha256").hexdigest()


def _build_name_mapping(key: str, given_names: NamePools) -> dict[str, str]:
    """Map each name to the next in a keyed cycle through its pool, so none maps to itself."""
    mapping = {}
    for pool in given_names.values():
        cycle = sorted(
            (name.lower() for name in pool), key=lambda name: _hmac_sha256(key, name)
        )
        mapping.update(zip(cycle, cycle[1:] + cycle[:1]))
    return mapping


def _generate_candidates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    inner_key, outer_key = (
        literal(_hmac_sha256(key, f"{label} {attempt}")) for label in ("inner", "outer")
    )
    suffix_cases = " ".join(
        f"WHEN {literal(kind)} THEN regexp_extract(value, {literal(pattern)}, 0)"
        for kind, pattern in _SUFFIX_PATTERNS.items()
    )
    pad_length = max(attempt - _FORMAT_PRESERVING_ATTEMPTS + 1, 0)
    padding = f"repeat(IF(kind = 'surname', 'a', '0'), {pad_length})"
    stem = f"concat(left(value, length(value) - length(ending)), {padding})"
    randomized = f"""CASE
        WHEN kind = 'ipv4' THEN concat({_randomize_octets_sql()}, {_randomize_chars_sql(padding, _ALPHABETS)})
        WHEN kind IN ('ipv6', 'secret') AND value NOT RLIKE '[g-z]'
            THEN {_randomize_chars_sql(stem, _HEX_ALPHABETS)}
        ELSE {_randomize_chars_sql(stem, _ALPHABETS)} END"""
    # Preserve a card number's first digit, which identifies the network, and its Luhn validity.
    card_payload = "concat(left(value, 1), substring(redrawn, 3))"
    check_digit = f"pmod({_luhn_sum_sql('value')} - {_luhn_sum_sql(f'concat({card_payload}, 0)')}, 10)"
    surrogate = f"IF(kind = 'card', concat({card_payload}, {check_digit}), concat(redrawn, ending))"
    return (
        entities.selectExpr(
            "*",
            f"sha2(concat({outer_key}, sha2(concat_ws(':', {inner_key}, kind, value), 256)), 256) AS seed",
            f"CASE kind {suffix_cases} ELSE '' END AS ending",
        )
        .withColumn("redrawn", expr(randomized))
        .selectExpr("kind", "value", f"{surrogate} AS surrogate")
    )


def _split_chars_sql(text: str) -> str:
    return f"regexp_extract_all({text}, '(?s).', 0)"


def _randomize_chars_sql(text: str, alphabets: Mapping[str, str]) -> str:
    branches = " ".join(
        f"WHEN c RLIKE {literal(pattern)}"
        f" THEN substring({literal(alphabet)}, int(pmod(xxhash64(seed, i), {len(alphabet)})) + 1, 1)"
        for pattern, alphabet in alphabets.items()
    )
    return f"array_join(transform({_split_chars_sql(text)}, (c, i) -> CASE {branches} ELSE c END), '')"


def _randomize_octets_sql() -> str:
    hash_expr = "xxhash64(seed, i)"
    octet = f"elt(length(octet), pmod({hash_expr}, 10), 10 + pmod({hash_expr}, 90), 100 + pmod({hash_expr}, 155))"
    return f"array_join(transform(split(value, '[.]'), (octet, i) -> {octet}), '.')"


def _luhn_sum_sql(digits: str) -> str:
    terms = "(c, i) -> IF(i % 2 = 0, int(c), 2 * int(c) - IF(c >= '5', 9, 0))"
    return f"aggregate(transform({_split_chars_sql(f'reverse({digits})')}, {terms}), 0, (a, b) -> a + b)"


def _apply_mention_format_sql() -> str:
    original_chars = _split_chars_sql("body")
    surrogate_chars = _split_chars_sql("surrogate")
    with_separators = rf"zip_with(split(body, r'\d', -1), {surrogate_chars}, (gap, digit) -> concat_ws('', gap, digit))"
    with_case = f"zip_with({original_chars}, {surrogate_chars}, (old, c) -> IF(old != lower(old), upper(c), c))"
    return f"array_join(IF({_IS_NUMERIC}, {with_separators}, {with_case}), '')"
