"""Synthetic training data for the PII tagger, for deployments without their own labelled data.

Each example combines context phrases and random PII values with random filler words. Non-PII
numbers, dates and headings are mixed in as negative examples. A tagger trained on this data only
learns these phrases, so real labelled data will give better results.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

from pyspark.sql import DataFrame, SparkSession

from pubsync.llm.frames import create_literal_table
from pubsync.llm.pii import LABELLED_SCHEMA, Span

# Template syntax: # is a digit, % a hex digit, ^ an uppercase letter, & a lowercase letter, ~ one
# to eight lowercase letters, and {a|b} a random choice.
_MONTH_TEMPLATE = "{January|February|March|April|May|June|July|August|September|October|November|December}"
_DATE_TEMPLATES = (
    "##/##/19##",
    "19##-##-##",
    "##.##.19##",
    f"{{#|##}} {_MONTH_TEMPLATE} 19##",
    f"{_MONTH_TEMPLATE} ##, 19##",
)
_STREET_TEMPLATE = "{Street|Road|Avenue|Lane|Drive|Boulevard}"

# Maps each PII kind to its context phrases, and each phrase to the value templates that can follow.
_PII_TEMPLATES = {
    "name": {
        "{Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Herr|Frau|Madame|Monsieur|Señor|Señora}": (
            "^~",
            "^~ ^~",
        ),
        "{my name is|My name is|Name:|Dear|Signed,|Regards,|Sincerely,|Patient:|Contact:}": (
            "^~ ^~",
            "^~ ^~{|-^~}",
            "^~ ^. ^~",
        ),
    },
    "address": {
        "{|||lives at|ship to|Address:}": (
            f"{{#|##|###|####}} ^~ {_STREET_TEMPLATE}",
            f"{{#|##|###|####}} ^~ {_STREET_TEMPLATE}, ^~, ^^ #####",
            "{#|##} {rue|avenue} ^~, ##### ^~",
            "{Calle ^~|^~ Straße|^~ Weg} {#|##}, ##### ^~",
        ),
    },
    "birth_date": {
        "{born|born on|Born|date of birth:|DOB|DOB:|geboren am|birthday is}": _DATE_TEMPLATES
    },
    "id_number": {
        "{||SSN|SSN:|social security number}": ("###-##-####",),
        "{passport|passport number|Passport no.|licence number}": ("{^|^^|#}########",),
    },
    "account": {
        "{||IBAN|IBAN:|pay to}": ("^^## #### #### #### #### ##{|##}", "^^" + "#" * 20)
    },
    "card": {
        "{card|card number|Card:|Amex|Visa}": (
            "#### ###### #####",
            "#### #### #### ####",
        )
    },
    "phone": {
        "{|||call|phone|Tel.}": ("(###) ###-####", "###-###-####", "###.###.####"),
        "{call|call me on|phone|Phone:|Tel.|Tel:|mobile|fax}": (
            "0# ## ## ## ##",
            "0## #### ####",
            "0{##|###} #######",
            "###-####",
        ),
        "{|||call}": ("+1 (###) ###-####", "+{#|##} ### ### ####", "+## ## #### ####"),
    },
    "email": {
        "{|||write to|Email:}": (
            "~{|.~|.##|_~|##}@{|~.|~#.}~.{com|org|net|de}",
            "~{|.~} [at] ~ [dot] {com|org|net}",
            "~{|.~}(at)~.{com|org|net}",
        ),
    },
    "ip": {
        "{||from|host}": (
            "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
            "2001:db8::%%%%:%%%%",
        )
    },
}
_NON_PII_TEMPLATES = (
    *_DATE_TEMPLATES,
    "{#|##|###|####|#####|######|#########}",
    "{|order |serial }{" + "#" * 12 + "|" + "#" * 16 + "}",
    "{version |Version |v|}{#|##}.{#|##}{|.#|.##}",
    "{#|##|###}.{#|##|###}.{#|##|###}.{#|##|###}",
    "{$|€|}{#|##|###}{,###|.##| ###}",
    "{pages ###-###|19##-20##|##:##|##:##:##|ISBN ###-#-##-######-#|(####)|[##]}",
    "^~ ^~{| ^~| ^~ ^~}{|, ^~ #.#| #.#| #}",
    "{^&|^&&|^&&&|^~}{.|.|.|:|,|} ^~{| ^~}",
    "{^&|^&&}. {^&|^&&|^~}{|.| ^~}",
    "^~, ^~, {^~|^^}, ^~{|, ^~, ^~}",
    "{^^|^^^|^^^^^}{| ^^^^| ^~|-^~-^~:}",
    '~{_~|} = "' + "%" * 40 + '"',
    "{https://|www.}~.{com|org|net}{|/~}",
)
_COMMON_WORDS = (
    "the of and to in a is it at on that for by number no der die und am le la de el en"
)
_PLAIN_WORD_TEMPLATE = "{~|~|~|~|~|~|~|~|^~|^~|^^^^}"
_WORD_SUFFIXES = ("",) * 30 + (
    ",",
    ",",
    ".",
    ".",
    ".",
    ".\n",
    "\n",
    ":",
    "!!",
    "?",
    " |",
    " -",
    "***",
)
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "&": string.ascii_lowercase + "éü",
}


def _render_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "~":
            return "".join(rng.choices(_ALPHABETS["&"], k=rng.randint(1, 8)))
        return rng.choice(_ALPHABETS[match[0]])

    resolved = re.sub(
        r"\{(.*?)\}", lambda match: rng.choice(match[1].split("|")), template
    )
    return re.sub(r"[#%^&~]", fill_placeholder, resolved)


def _generate_segments(rng: Random) -> Iterator[tuple[str, str | None]]:
    """Yield the (segment, kind) pairs of one example. The kind is None for non-PII segments."""
    for _ in range(rng.randint(1, 16)):
        random_value = rng.random()
        if random_value < 0.12:
            kind = rng.choice(["name", "phone", *_PII_TEMPLATES])
            phrase, value_templates = rng.choice(list(_PII_TEMPLATES[kind].items()))
            yield f"{_render_template(phrase, rng)} ".lstrip(), None
            yield _render_template(rng.choice(value_templates), rng), kind
        elif random_value < 0.3:
            yield _render_template(rng.choice(_NON_PII_TEMPLATES), rng), None
        elif random_value < 0.5:
            yield rng.choice(_COMMON_WORDS.split()), None
        else:
            yield _render_template(_PLAIN_WORD_TEMPLATE, rng), None
        is_noisy = rng.random() < 0.02
        suffix = (
            rng.choice(string.punctuation) * 3
            if is_noisy
            else rng.choice(_WORD_SUFFIXES)
        )
        yield suffix if suffix.endswith("\n") else f"{suffix} ", None


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic (text, spans) examples. The output is deterministic for a given seed."""
    rng = Random(seed)
    for _ in range(count):
        text, spans = "", []
        for segment, kind in _generate_segments(rng):
            if kind:
                spans.append((kind, len(text), len(text) + len(segment)))
            text += segment
        yield text, spans


def create_synthetic_examples_df(spark: SparkSession, count: int = 5_000) -> DataFrame:
    """Return the output of `generate_synthetic_examples` as a labelled DataFrame."""
    rows = (
        (
            text,
            [{"kind": kind, "start": start, "end": end} for kind, start, end in spans],
        )
        for text, spans in generate_synthetic_examples(count)
    )
    return create_literal_table(spark, rows, LABELLED_SCHEMA)
