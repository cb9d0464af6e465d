"""Synthetic labelled examples for training the PII detector. All values are randomly generated.

Each PII format appears after its context cues and, if it is distinctive, in plain prose without them. Hard negatives
(similar non-PII values) appear in the same prose, so the model must use both format and context.
"""

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Each placeholder in a template is replaced with a random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "~": string.digits + "abcdef",
    "`": string.digits + "ABCDEF",
    "*": string.ascii_letters + string.digits,
}

_NEUTRAL_PREFIXES = ["", "", "??? ", "the ", "\n", "("]
_CARD_TEMPLATES = [
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    "3### ###### #####",
]
_PHONE_TEMPLATES = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+# (###) ###-####",
    "+## ### ### ####",
    "0# ## ## ## ##",
]
_NUMBER_TEMPLATES = [
    "########",
    "#########",
    "##########",
    "###########",
    "############",
    "#############",
]
_DATE_TEMPLATES = ["19##-0#-1#", "20##-1#-2#", "1#/0#/19##", "#.#.20##"]
_DIGEST_TEMPLATES = [
    "~" * 18,
    "~" * 32,
    "~" * 40,
    "`" * 40,
    "~" * 64,
    "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
]
_SECRET_CUES = [
    "password=",
    "PASSWORD=",
    "password: ",
    "pwd=",
    'token = "',
    'TOKEN = "',
    "api_key=",
    "secret: '",
]

# Each case is (PII kind or None for a negative example, value templates, prefixes that may precede the value).
_CASES = (
    (
        "mailbox",
        [
            "????? [at] ?????? [dot] ???",
            "???.????(at)?????.??",
            "?????? at ????? dot com",
        ],
        _NEUTRAL_PREFIXES,
    ),
    (
        "mailbox",
        ["????## @ ??????.???", "???é??.##@????#.???????.???", "????@??ü???.de"],
        [*_NEUTRAL_PREFIXES, "email: "],
    ),
    (
        "mailbox",
        ["????.????? at ??????.com"],
        ["email: ", "mail ", "contact ", "write to "],
    ),
    (
        None,
        [
            "????????? at ??????.com",
            "???? at ???.???.org",
            "?????? at #.##",
            "???? @ ##.##",
            "?? at ???.?",
        ],
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        ["????? at 1##.##.1##.##", "???, at ????.##", "????. at ??.##"],
        _NEUTRAL_PREFIXES,
    ),
    ("telephone", _PHONE_TEMPLATES, [*_NEUTRAL_PREFIXES, "call ", "phone: "]),
    (
        "telephone",
        ["##########", "### ### ###", "0### #######", "#### ####"],
        ["tel. ", "call me on ", "fax: "],
    ),
    (None, _PHONE_TEMPLATES[1:3], ["part ", "order no. ", "ISBN ", "SKU: "]),
    ("account", _CARD_TEMPLATES[:1], _NEUTRAL_PREFIXES),
    ("account", _CARD_TEMPLATES, [*_NEUTRAL_PREFIXES, "card ", "Visa: "]),
    (
        "account",
        _NUMBER_TEMPLATES,
        ["account ", "account no. ", "Konto: ", "card number "],
    ),
    (
        None,
        [*_CARD_TEMPLATES[:3], *_NUMBER_TEMPLATES],
        [
            "order ",
            "tracking number ",
            "serial: ",
            "invoice no. ",
            "0.",
            "3.",
            "/????/",
        ],
    ),
    (
        None,
        [
            *_NUMBER_TEMPLATES,
            "19##-20##",
            "##.######",
            "## ### ###",
            "###.###.###",
            "978-#-####-####-#",
        ],
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        _NUMBER_TEMPLATES,
        [*_NEUTRAL_PREFIXES, "total: ", "$", "timestamp=", "????="],
    ),
    (
        None,
        ["1##.1##.1##.1##", "##.1##.1##.##", "#.1##.1##.1##", "#" * 18, "#" * 24],
        _NEUTRAL_PREFIXES,
    ),
    (
        "iban",
        [
            "DE## #### #### #### #### ##",
            "FR#########################",
            "GB##WEST##############",
        ],
        _NEUTRAL_PREFIXES,
    ),
    (
        "iban",
        ["NO#############", "ES## #### #### #### #### ####"],
        ["IBAN ", "transfer to "],
    ),
    (
        None,
        ["AB##########", "XY## #### ^^^^"],
        [*_NEUTRAL_PREFIXES, "tracking ", "part "],
    ),
    ("identity", ["###-##-####"], [*_NEUTRAL_PREFIXES, "SSN "]),
    (
        "identity",
        ["#########", "### ## ####"],
        ["SSN: ", "passport no. ", "social security number "],
    ),
    (
        "device",
        [
            "2001:db8:~~~~:~~~:~~~~:~~:~~~~:~~~~",
            "fe80::~~~~:~~~~:~~~~",
            "``:``:``:``:``:``",
        ],
        [*_NEUTRAL_PREFIXES, "ip "],
    ),
    (
        "device",
        ["~~:~~:~~:~~:~~:~~", "2001:db8::~~~~"],
        [*_NEUTRAL_PREFIXES, "MAC address "],
    ),
    (None, ["1#:3#:0#", "#:#:#", "0#:1#:2#:0#", "a::b"], [*_NEUTRAL_PREFIXES, "at "]),
    (
        "secret",
        ["AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32, "*" * 40],
        [*_NEUTRAL_PREFIXES, "key "],
    ),
    (
        "secret",
        [*_DIGEST_TEMPLATES, "*" * 8, "*" * 12, "??????##!", "`" * 18, "*" * 24],
        _SECRET_CUES,
    ),
    (
        None,
        _DIGEST_TEMPLATES,
        [*_NEUTRAL_PREFIXES, "commit ", "sha256: ", "checksum=", "uuid "],
    ),
    (
        None,
        ["??????", "?????????", "???????-????", "??????##"],
        ["????: ", "???=", "note: ", '????="'],
    ),
    (
        None,
        [
            "???-?????-????-20##",
            "?????/??????/??#/????",
            "????_??????_??_##",
            "//???????",
        ],
        [*_NEUTRAL_PREFIXES, "https:"],
    ),
    (
        "birthdate",
        _DATE_TEMPLATES,
        ["born ", "born on ", "date of birth: ", "DOB ", "geboren am "],
    ),
    (None, _DATE_TEMPLATES, [*_NEUTRAL_PREFIXES, "on ", "published ", "updated: "]),
)
_PREFIX_TEMPLATES = [
    "",
    "?????? ??? ",
    "??????? ????? ??, ",
    "???? ?????????.\n",
    "?? ???? ?? ",
]
_SUFFIX_TEMPLATES = [
    "",
    " ????? ???",
    " ?? ???????",
    ". ????",
    ", ??? ??",
    "\n?????",
    '" ???',
    ") ??",
]
_QUANTITY_SUFFIXES = [" bytes", " views", " EUR"]


def made_up_examples(
    spark: SparkSession, n_per_case: int = 250, seed: int = 0
) -> DataFrame:
    """Generate rows with a short ``text`` and its labelled PII ``spans`` (kind, start and end)."""
    cases_json = json.dumps(
        [
            {"kind": kind, "formats": templates, "cues": cues}
            for kind, templates, cues in _CASES
        ]
    )
    schema = "array<struct<kind: string, formats: array<string>, cues: array<string>>>"
    case_rows = spark.range(n_per_case).select(
        "id", F.posexplode(F.from_json(F.lit(cases_json), schema)).alias("nth", "case")
    )
    alphabets = F.create_map(
        *(F.lit(part) for entry in _PLACEHOLDER_ALPHABETS.items() for part in entry)
    )
    case = F.col("case")

    def random_index(n_options: Column, *salt: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id", "nth", *salt), n_options).cast(
            "int"
        )

    def render_random_template(templates: Column, name: str) -> Column:
        def fill_placeholder(character: Column, i: Column) -> Column:
            alphabet = alphabets[character]
            return F.coalesce(
                F.substring(
                    alphabet, 1 + random_index(F.length(alphabet), F.lit(name), i), 1
                ),
                character,
            )

        template = templates[random_index(F.size(templates), F.lit(name))]
        return F.array_join(
            F.transform(F.split(template, ""), fill_placeholder), ""
        ).alias(name)

    suffixes = F.when(
        case["kind"].isNull(), F.lit([*_SUFFIX_TEMPLATES * 2, *_QUANTITY_SUFFIXES])
    ).otherwise(F.lit(_SUFFIX_TEMPLATES))
    parts = {
        "lead": F.lit(_PREFIX_TEMPLATES),
        "cue": case["cues"],
        "value": case["formats"],
        "tail": suffixes,
    }
    rendered_parts = case_rows.select(
        "case.kind", *map(render_random_template, parts.values(), parts)
    )
    start = F.length("lead") + F.length("cue")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    spans = F.filter(F.array(span), lambda candidate: candidate["kind"].isNotNull())
    return rendered_parts.select(F.concat(*parts).alias("text"), spans.alias("spans"))
