"""PII candidate generation, and the features a model uses to separate real PII from false positives.

The four base kinds are accepted whenever their pattern matches and their check passes. The other generators are
deliberately permissive, and their matches may overlap. No pattern recurses or has unbounded backtracking, so a
megabyte of digits costs no more than any other text.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.llm.columns import bind, constant_array, count_characters, prefix_scan

_CONTEXT_CHARACTERS = 32


class CandidateGenerator(NamedTuple):
    """A regex for one kind of PII. Base kinds have a ``check``; others have ``cues``, keywords that often precede it."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None
    cues: str = ""


def passes_luhn(value: Column) -> Column:
    """Return whether the digits in ``value`` pass the Luhn checksum used by payment cards."""
    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    doubled = constant_array((sum(divmod(2 * digit, 10)) for digit in range(10)), "int")
    weighted_digits = F.transform(
        digits, lambda digit, i: F.when(i % 2 == 0, digit).otherwise(doubled[digit])
    )
    return (
        F.aggregate(weighted_digits, F.lit(0), lambda acc, digit: (acc + digit) % 10)
        == 0
    )


def _is_card_number(value: Column) -> Column:
    return F.when(
        count_characters(value, "[0-9]").between(12, 19), passes_luhn(value)
    ).otherwise(False)


_OCTET_PATTERN = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_MAILBOX_LOCAL_CHARS = r"[\p{L}\p{N}._%+-]"
_DOMAIN_LABEL_PATTERN = r"[\p{L}\p{N}-]{1,63}+"
_AT_PATTERN = r"(?: ?@ ?| ?[\[(](?i:at)[\])] ?| (?i:at) )"
_DOT_PATTERN = r"(?:\.| ?[\[(](?i:dot)[\])] ?| (?i:dot) )"

BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^(?:{_OCTET_PATTERN}(?:\.|$)){{4}}$"),
    ),
    CandidateGenerator("card", "[0-9](?:[ -]?[0-9])++", _is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: count_characters(value, "[0-9]").between(9, 15),
    ),
)
PROPOSAL_GENERATORS = (
    CandidateGenerator(
        "mailbox",
        rf"(?<!{_MAILBOX_LOCAL_CHARS}){_MAILBOX_LOCAL_CHARS}{{1,64}}+{_AT_PATTERN}{_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN}{_DOMAIN_LABEL_PATTERN}){{1,5}}",
        cues="e-?mail|mail|write|contact|reach|correo|courriel",
    ),
    CandidateGenerator(
        "telephone",
        r"(?<![0-9+])(?:0[0-9](?:[ .][0-9]{2}){4}"
        r"|(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4})(?![0-9])",
        cues="phone|tel|telefon|teléfono|téléphone|call|fax|mobile|cell|whatsapp",
    ),
    CandidateGenerator(
        "account",
        r"(?<![0-9])(?:[0-9]{8,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
        cues="card|visa|mastercard|amex|account|acct|konto|karte|carte|compte|tarjeta|cuenta",
    ),
    CandidateGenerator(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
        cues="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    CandidateGenerator(
        "identity",
        "(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
        cues="ssn|social security|passport|taxpayer|national id|dni",
    ),
    CandidateGenerator(
        "device",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])",
        cues="ip|ipv6|mac|address|client|host",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=AKIA|[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}"
        r"""|(?<=[=:] ?["']?)[\w!@#$%^&*+/-]{6,}+""",
        cues="password|passwd|pwd|passwort|contraseña|passe|secret|token|key|apikey|bearer",
    ),
    CandidateGenerator(
        "birthdate",
        "(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4})(?![0-9])",
        cues="born|birth|birthday|dob|geboren|née?|nacimiento",
    ),
)
PII_KINDS = tuple(
    generator.kind for generator in (*BASE_GENERATORS, *PROPOSAL_GENERATORS)
)

# A prefilter that a text must match to be scanned, keywords that precede non-PII numbers, and units that follow them.
_PREFILTER_PATTERN = r"[0-9@=:\[(]|\.\p{L}| (?i:dot) |AKIA"
_NON_PII_CUES = (
    r"order|invoice|tracking|serial|isbn|sku|part|item|ref|version|build|commit|checksum|sha\d*|md5|hash|uuid"
    "|total|price|population|timestamp|published|updated"
)
_UNIT_SUFFIX_PATTERN = (
    r"(?i)^ ?(?:[€£]|(?:usd|eur|km|kg|ms|bytes|views|people|units)\b)"
)

_FEATURE_CHAR_CLASSES = (
    "[0-9]",
    "[a-z]",
    "[A-Z]",
    "[g-zG-Z]",
    " ",
    r"\.",
    "-",
    ":",
    "[@+]",
    r"[\[(]",
    "[_/]",
)


def candidates(text: Column) -> Column:
    """Return the matches from all generators, excluding base matches that fail validation.

    Each match is a struct of ``generator`` (an index into ``PII_KINDS``), ``start`` and ``end`` offsets in code points,
    the matched ``value``, and the context ``before`` and ``after`` it.
    """

    def find_matches(full_text: Column) -> Column:
        generator_matches = [
            F.struct(
                F.lit(generator_id).alias("generator"),
                F.regexp_extract_all(full_text, F.lit(generator.pattern), 0).alias(
                    "values"
                ),
            )
            for generator_id, generator in enumerate(
                (*BASE_GENERATORS, *PROPOSAL_GENERATORS)
            )
        ]
        non_empty = F.filter(
            F.array(*generator_matches), lambda matches: F.size(matches["values"]) > 0
        )
        return F.flatten(
            F.transform(
                non_empty, lambda matches: _add_match_offsets(full_text, matches)
            )
        )

    def is_valid(candidate: Column) -> Column:
        checks = [generator.check(candidate["value"]) for generator in BASE_GENERATORS]
        return F.coalesce(_select_by_index(candidate["generator"], checks), F.lit(True))

    prefiltered = F.filter(
        F.array(text), lambda full_text: full_text.rlike(_PREFILTER_PATTERN)
    )
    return F.filter(F.flatten(F.transform(prefiltered, find_matches)), is_valid)


def features(candidate: Column) -> Column:
    """Build the feature vector for a proposed candidate from its kind, format and context."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]

    def has_preceding_cue(cues: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cues})(?!\p{{L}})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+$"
        )

    cue_matches = [
        has_preceding_cue(generator.cues) for generator in PROPOSAL_GENERATORS
    ]
    feature_columns = [
        *(
            candidate["generator"] == PII_KINDS.index(generator.kind)
            for generator in PROPOSAL_GENERATORS
        ),
        F.length(value),
        *(
            count_characters(value, character_class)
            for character_class in _FEATURE_CHAR_CLASSES
        ),
        F.regexp_count(
            value, F.lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])")
        )
        / F.length(value),
        _is_card_number(value),
        value.rlike("^(?:AKIA|gh[pousr]_|sk[_-]|xox[abp]-|AIza)"),
        value.rlike(r"(?i)\Wdot\W"),
        _select_by_index(candidate["generator"] - len(BASE_GENERATORS), cue_matches),
        has_preceding_cue(_NON_PII_CUES),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"(?:[\p{L}/#$€£]|[0-9][.,-])\z"),
        after.rlike(r"^(?:[\p{L}/]|[.,-][0-9])"),
        after.rlike(_UNIT_SUFFIX_PATTERN),
    ]
    return F.array(*(column.cast("double") for column in feature_columns))


def _add_match_offsets(text: Column, matches: Column) -> Column:
    """Add offsets and context to one generator's matches, using a prefix sum of the match and gap lengths."""
    generator_id = matches["generator"]
    values = matches["values"]

    def locate_matches(gaps: Column) -> Column:
        def build_candidates(ends: Column) -> Column:
            return F.transform(
                values,
                lambda value, i: F.struct(
                    generator_id.alias("generator"),
                    (ends[i + 1] - F.length(value)).alias("start"),
                    ends[i + 1].alias("end"),
                    value.alias("value"),
                    F.right(gaps[i], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                    F.left(gaps[i + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
                ),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return bind(
            prefix_scan(segment_lengths, lambda acc, length: acc + length),
            build_candidates,
        )

    return bind(
        _select_by_index(
            generator_id,
            [
                F.split(text, generator.pattern)
                for generator in (*BASE_GENERATORS, *PROPOSAL_GENERATORS)
            ],
        ),
        locate_matches,
    )


def _select_by_index(index: Column, options: list[Column]) -> Column:
    """Return the option at ``index``, or null if out of range. The other options are not evaluated."""
    return F.coalesce(*(F.when(index == i, option) for i, option in enumerate(options)))
