"""Synthetic training data for the PII tagger, for use when no hand-labeled data is available.

All values are randomly generated and contain no real PII. The tagger only sees word shapes and a few cue words, so
random filler works as well as prose. Hard negatives such as dates, versions and checksums are included unlabeled.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from foldstack.llm.pii_patterns import Span
from foldstack.sources.tables import create_small_dataframe

SPAN_TYPE = "array<struct<kind: string, start: int, end: int>>"

# Each template placeholder expands to one random character from its alphabet; ~ expands to a random lowercase word.
_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "§": "0123456789abcdef",
    "¶": string.ascii_uppercase + string.digits,
    "¤": string.ascii_letters + string.digits,
}

# Maps each PII kind to (value formats, context templates). The empty kind holds the non-PII hard negatives.
_TEMPLATES = {
    "phone": (
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+# (###) ###-####",
            "+## ## #### ####",
            "+###########",
        ),
        ("{}", "{}", "call {}", "Phone: {}", "Tel. {}", "fax {}"),
    ),
    "ssn": (("###-##-####",), ("{}", "SSN {}", "SSN: {}", "social security number {}")),
    "email": (
        (
            "~@~.com",
            "~.##@~#.~.org",
            "~ [at] ~ [dot] com",
            "~ (at) ~ (dot) org",
            "~[at]~.net",
        ),
        ("{}", "{}", "Email: {}", "contact {}"),
    ),
    "ip": (
        (
            "1##.1##.#.##",
            "##.##.1##.1##",
            ":".join(["§§§§"] * 8),
            "2001:§§§::§§§§:§§§§",
            "fe80::§§§§:§§§§:§§§§",
        ),
        ("{}", "{}", "IP {}", "host {}"),
    ),
    "secret": (
        (
            "§" * 32,
            "§" * 40,
            "¤" * 24,
            "¤" * 40,
            "¶" * 20,
            "¶" * 40,
            "~_" + "¤" * 30,
            "^~##",
            "~#^~#",
        ),
        (
            'token = "{}"',
            "token: {}",
            "api_key = '{}'",
            "password: {}",
            'secret = "{}"',
            "Bearer {}",
            "PASSWORD = {}",
        ),
    ),
    "name": (
        ("^~ ^~", "^~", "^~ ^. ^~"),
        ("Mr. {}", "Mrs. {}", "Ms. {}", "Dr. {}", "Prof. {}"),
    ),
    "": (
        (
            *(
                "#",
                "##",
                "###",
                "####",
                "#####",
                "#.",
                "#.#.",
                "#.#",
                "#.##.#",
                "v#.#",
                "(##)",
                "(####)",
                "[#]",
                "##%",
            ),
            *(
                "####-##-##",
                "##/##/####",
                "##.##.####",
                "##:##",
                "##:##:##",
                "####-####",
                "###-###",
                "$#,###.##",
            ),
            *(
                "#" * 10,
                "#" * 16,
                "### ###",
                "#### #### ####",
                "+##",
                "§" * 32,
                "§" * 40,
                "~#",
                "^^##",
            ),
            *(
                "^~ ^~",
                "^~ ^~ ^~",
                "^^^",
                "https://~.com/~",
                "www.~.org",
                "~.txt",
                "@~",
                "~_~",
                "~~~~",
                "~***",
                "|",
            ),
            *(
                "~#_~",
                "~.~(~#,~='~-#')",
                "{#}{#:~}.~('~')",
                "~/~-#.#/~#_~.~",
                "~(#).__~__(#)",
                "(^+####..^+###^)",
            ),
        ),
        (
            "{}",
            "{}",
            "{}",
            "page {}",
            "version {}",
            "commit {}",
            "at {}",
            'size = "{}"',
            "Date: {}",
        ),
    ),
}
_DECOY_CUES = (
    "token ~",
    "password ~",
    "secret ^~",
    "call ~",
    "key = ~",
    "contact ^~",
    "phone ~",
    "dr ~",
    "ms ^~",
)
_FILLER = (
    *("~",) * 16,
    *("^~", "^~", "~,", "~.", "~~", "^^^^!!", "~:", '"~"', "~é", "É~"),
    *(
        "#",
        "## ###",
        "# ## ####",
        "### ## #",
        "!!",
        "...",
        "--",
        "=",
        "(~)",
        "(^~",
        "~)",
        "~-~",
        "~'s",
        "~/~",
        "~()",
    ),
    *("~.~", "~ = #", '~ = "~"', "e.g. ^~", "^~^~", "[~]", "~;"),
    # Hard negatives for titles: abbreviations and very short sentences.
    *("~. ^~", "^. ^~", "^. ^~.", "^~. ^~", "^a. ^~ ^~", "^. ^.", "^~. ^. ^~,"),
)


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[0] == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 9)))
        return rng.choice(_ALPHABETS[match[0]])

    return re.sub(f"[~{''.join(_ALPHABETS)}]", expand_placeholder, template)


def generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    """Return a line of filler containing two values (PII or hard negatives), along with its PII spans."""
    text, spans = "", []
    for kind in rng.sample([*_TEMPLATES, "", "", ""], 2):
        filler = rng.choices(_FILLER, k=rng.randint(0, 4)) + rng.choices(
            _DECOY_CUES, k=rng.random() < 0.15
        )
        formats, contexts = _TEMPLATES[kind]
        prefix, suffix = rng.choice(contexts).split("{}")
        text += (
            "".join(f"{_fill_template(template, rng)} " for template in filler) + prefix
        )
        value = _fill_template(rng.choice(formats), rng)
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += f"{value}{suffix}{rng.choice(['', '', '', ',', '.'])} "
    return (
        text
        + " ".join(
            _fill_template(template, rng)
            for template in rng.choices(_FILLER, k=rng.randint(0, 3))
        ),
        spans,
    )


def generate_example_table(
    spark: SparkSession, num_rows: int = 2_500, seed: int = 0
) -> DataFrame:
    """Return a DataFrame of ``num_rows`` synthetic examples with ``text`` and ``spans`` columns."""
    rng = random.Random(seed)
    examples = (generate_example(rng) for _ in range(num_rows))
    labeled_rows = [
        (text, [span._asdict() for span in spans]) for text, spans in examples
    ]
    return create_small_dataframe(
        spark, labeled_rows, f"text string, spans {SPAN_TYPE}"
    )
