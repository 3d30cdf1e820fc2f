"""Regex patterns for PII entities, and SQL expressions that detect their mentions in text."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from vigilmesh.functions.numbers import matches_fully
from vigilmesh.functions.sql import case_when, literal

# Common given names by script and gender. A name is replaced by another from the same pool.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima
        Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria
        María Marie Mary Monika Nancy Olivia Patricia Petra Priya Sabine Sarah Sophie Susan
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Andreas Andrew Anthony Antonio Bob Carlos Charles Christopher Daniel David François
        George Hans Henry Jacques James Javier John Joseph José Juan Jürgen Kevin Klaus Louis Luis
        Matthew Michael Miguel Mohammed Paul Peter Pierre Richard Robert Steven Thomas William
        Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): """
        Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана
    """.split(),
    (
        "Cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей
    """.split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Sr Sra Señor Señora".split()

NamePools = Mapping[tuple[str, str], Sequence[str]]

# Word boundaries consider only digits and Latin, Greek and Cyrillic letters, because text in scripts
# written without spaces may be directly adjacent to a mention.
_WORD_CHARS = "0-9A-Za-zÀ-ÖØ-öø-ɏΆ-ώЀ-ӿ"
_WORD_START = f"(?<![{_WORD_CHARS}])"
_WORD_END = f"(?![{_WORD_CHARS}])"
_NAME_PATTERN = r"\p{Lu}\p{Ll}++(?:\p{Lu}\p{Ll}++)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_SECRET_ASSIGNMENT = (
    "(?i:api[_-]?key|access[_-]?key|secret(?:[_-]?key)?|token|passw(?:or)?d)"
    r"""["']?[ \t]{0,3}[:=][ \t]{0,3}"""
)
_KEY_PREFIX = "(?:AKIA|gh[pousr]_|sk-|xox[bp]-|Bearer )"
_COUNTRY_CODE = r"\+(?:[17]|\d{2,3}(?=[ .(-])|\d\d)"


class EntityType(NamedTuple):
    """Regexes for an entity's mentions (``pattern``) and the non-PII prefix to preserve (``lead``)."""

    pattern: str
    lead: str = ""


# Order matters: the first matching entity type is used.
ENTITY_TYPES = {
    "secret": EntityType(
        rf"""{_SECRET_ASSIGNMENT}(?:["'](?=\S{{0,3}}[A-Za-z0-9])[^\s"']{{6,}}+"""
        r"|(?=[A-Za-z_/+=-]{0,64}\d)[\w/+=-]{8,}+)"
        rf"|{_KEY_PREFIX}[A-Za-z0-9][\w.-]{{14,}}\w",
        rf"""{_SECRET_ASSIGNMENT}["']?|{_KEY_PREFIX}""",
    ),
    "email": EntityType(
        rf"[{_WORD_CHARS}][{_WORD_CHARS}._%+-]{{0,63}}+@(?:[{_WORD_CHARS}-]{{1,63}}+\.){{1,8}}[A-Za-z]{{2,24}}"
    ),
    "ipv4": EntityType(rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"),
    "ipv6": EntityType(
        rf"(?=[A-Fa-f]{{0,3}}\d){_HEXTET}(?:(?::{_HEXTET}){{7}}"
        rf"|(?<=\w{{4}})(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}){_WORD_END}"
    ),
    "card": EntityType(
        r"(?<!\d\.)\d{4}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})(?!\d)"
    ),
    "ssn": EntityType(r"\d{3}-\d\d-\d{4}(?!\d)"),
    "phone": EntityType(
        rf"(?:{_COUNTRY_CODE}[ .-]?)?(?:\(\d{{3}}\)[ .-]?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}(?!\d)"
        r"|\+\d(?:[ ()-]{0,2}\d){7,14}(?!\.?\d)",
        _COUNTRY_CODE,
    ),
}
# Entities of these types are identified by their digits alone, regardless of formatting.
NUMERIC_ENTITY_TYPES = ("card", "ssn", "phone")


def all_given_names(pools: NamePools) -> list[str]:
    return [name for pool in pools.values() for name in pool]


def person_name_pattern(text: str, pools: NamePools) -> str:
    """Return SQL that builds a regex alternation of the words in the person names in ``text``.

    A person name either starts with a known given name or follows a title.
    """
    titles = "|".join(TITLES)
    given_names = "|".join(rf"\Q{name}\E" for name in all_given_names(pools)) or "(?!)"
    name_tail = (
        rf"(?:\p{{Lu}}\. |\p{{Lu}}['’])?{_NAME_PATTERN}(?:[ -]{_NAME_PATTERN}){{0,2}}"
    )
    full_name = rf"(?=\p{{Lu}}){_WORD_START}(?:(?:(?:{titles})\.? ){{1,3}}|({given_names})[ -](?!\1{_WORD_END})){name_tail}"
    mentions = f"array_join(regexp_extract_all({text}, {literal(full_name)}, 0), ' ')"
    words = f"array_except(regexp_extract_all({mentions}, {literal(_NAME_PATTERN)}, 0), {literal(TITLES)})"
    return f"array_join({words}, '|')"


def mention_pattern(name_pattern: str) -> str:
    """Return SQL that builds the regex for all mentions in a text, given its ``person_name_pattern``.

    Once a word is detected as part of a person name, every occurrence in that text is a mention.
    """
    static_pattern = literal(
        f"{_WORD_START}(?:{'|'.join(entity.pattern for entity in ENTITY_TYPES.values())})"
    )
    prefix = literal(rf"|(?=\p{{Lu}}){_WORD_START}(?:")
    suffix = literal(f"){_WORD_END}")
    return f"IF({name_pattern} = '', {static_pattern}, concat({static_pattern}, {prefix}, {name_pattern}, {suffix}))"


def classify_mention(mention: str, pools: NamePools) -> str:
    cases = {
        name: matches_fully(mention, entity.pattern)
        for name, entity in ENTITY_TYPES.items()
    }
    cases["given_name"] = (
        f"array_contains({literal(['', *all_given_names(pools)])}, {mention})"
    )
    return case_when(cases, "surname")


def preserved_prefix(mention: str, entity_type: str) -> str:
    branches = (
        f"WHEN {literal(name)} THEN regexp_extract({mention}, {literal(f'^(?:{prefix})')}, 0)"
        for name, (_, prefix) in ENTITY_TYPES.items()
        if prefix
    )
    return f"CASE {entity_type} {' '.join(branches)} ELSE '' END"
