"""Synthetic labelled examples for training the span model on common PII formats.

All values are randomly generated from templates; no real personal data is used.
"""

from __future__ import annotations

import random
import re
import string

from erario.llm.segments import SECRET_CUES, TITLES
from erario.llm.semi_crf import Example

# Template syntax: ``{d3}`` is three digits, ``{w2-8}`` two to eight letters, ``{o}`` an IPv4 octet.
_ALPHABETS = {
    "d": string.digits,
    "w": string.ascii_lowercase,
    "W": string.ascii_uppercase,
    "l": string.ascii_letters,
    "x": "0123456789abcdef",
    "a": string.ascii_letters + string.digits,
    "A": string.ascii_uppercase + string.digits,
}
_PLACEHOLDER = re.compile(r"\{(\w)(\d*)-?(\d*)\}")
_NAME = "{W1}{w2-8}"

# Maps each PII kind to the cue words that may precede a value and to its value templates.
FORMATS = {
    "email": (
        ["email:", "contact", "to"],
        [
            f"{mailbox}@{domain}"
            for mailbox in (
                "{w2-9}",
                "{w1-9}.{w2-9}",
                "{w1-9}.{d1-4}",
                "{w2-9}{d1-4}",
                "{w3}_{w4}",
            )
            for domain in (
                "{w3-9}.com",
                "{w3-9}.{w2-3}",
                "{a3-7}.{w3-9}.{w2-3}",
                "{w4}-{w5}.org",
            )
        ],
    ),
    "ip": (
        ["ip", "host", "from"],
        ["{o}.{o}.{o}.{o}"] * 3
        + ["2001" + ":{x1-4}" * 7, "fe80::{x4}:{x3-4}:{x4}:{x2-4}"],
    ),
    "card": (
        ["card", "visa", "card number:"],
        [
            *("{d16}", "{d16}", "3{d14}"),
            *("{d4} {d4} {d4} {d4}", "{d4}-{d4}-{d4}-{d4}", "{d4} {d6} {d5}"),
        ],
    ),
    "phone": (
        ["phone:", "tel.", "call", "fax"],
        [
            *("+{d1-2} ({d3}) {d3}-{d4}", "+{d2} {d2-3} {d3-4} {d4}", "+{d10-13}"),
            *(
                "+{d1}-{d3}-{d3}-{d4}",
                "({d3}) {d3}-{d4}",
                "{d3}-{d3}-{d4}",
                "{d3}.{d3}.{d4}",
            ),
            *("0{d2} {d4} {d4}", "0{d1} {d2} {d2} {d2} {d2}"),
        ],
    ),
    "iban": (
        ["IBAN", "account"],
        ["{W2}{d2} {d4} {d4} {d4} {d4} {d2-4}", "{W2}{d2} {W4} {d4} {d4} {d4} {d2}"],
    ),
    "national_id": (["SSN", "id:"], ["{d3}-{d2}-{d4}", "{d1}.{d3}.{d3}-{d1}"]),
    "secret": (
        ["token =", "token:", "api_key =", "key:", "secret =", "password:", "Bearer"],
        [
            *(
                "{x31}{d1}",
                "{x39}{d1}",
                "{x63}{d1}",
                "{a12-24}{d1}{a12-24}",
                "AKIA{A15}{d1}",
            ),
            *("{w12-20}", "{w16-36}", "{l12-40}", "AKIA{W16}"),
        ],
    ),
    "birth_date": (
        ["born", "DOB:", "date of birth:", "birthday"],
        [
            "19{d2}-0{d1}-1{d1}",
            "20{d2}-0{d1}-1{d1}",
            "{d2}/{d2}/19{d2}",
            "{d2}.{d2}.19{d2}",
        ],
    ),
    "street_address": (
        ["address:", "at", "ship to"],
        [
            f"{prefix} {name} {suffix}".strip()
            for name in (_NAME, f"{_NAME} {_NAME}")
            for prefix, suffix in [
                *(("{d1-4}", street) for street in ("Street", "Avenue", "Rd")),
                *(("Calle", "{d1-4}"), ("Avenida", "{d1-4}")),
                *(("{d1-3} rue", ""), ("", "Strasse {d1-3}")),
            ]
        ],
    ),
    "person": (
        ["Dear", "by", "signed:"],
        [
            f"{title}{period} {name}"
            for title in TITLES
            for period in ("", ".")
            for name in (
                _NAME,
                *(f"{_NAME}{sep}{_NAME}" for sep in (" ", " {W1}. ", "-")),
            )
        ],
    ),
}
# Kinds that can only be distinguished from non-PII values by a preceding cue word.
_KINDS_REQUIRING_CUE = ("secret", "birth_date")
# Negative examples: numbers and codes that are not PII.
NON_PII_FORMATS = [
    *(
        "{d1-2}",
        "{d1-2}",
        "{d3-8}",
        "19{d2}",
        "20{d2}",
        "{d1-2}.{d1-2}",
        "{d1-3},{d3},{d3}.{d2}",
    ),
    *(
        "version {d1}.{d1-2}.{d1-2}",
        "v{d1}.{d1}",
        "{W2}-{W2} {d1}.{d1}",
        "{w3-6}{d1-2}",
        "@{w4-9}",
    ),
    *(
        "20{d2}-0{d1}-1{d1}",
        "{d2}/{d2}/20{d2}",
        "{d2}.{d2}.20{d2}",
        "{d2}:{d2}:{d2}",
        "{d1-2}%",
    ),
    *(
        "19{d2}-20{d2}",
        "pp. {d2-3}-{d3}",
        "(19{d2})",
        "${d1-4}.{d2}",
        "{d1}.{d5-16}",
        "+{d1-3}",
    ),
    *("ISBN 978{d10}", "commit {x40}", "sha256 {x64}", "md5 {x32}", "#{x6}"),
    *(
        "{d1-2} {d1-3} {d1-3}",
        "{d1-2}.{d1}.{d4-5}.{d1-4}",
        "{d1-2}.{d3}.{d3}",
        "{d1-3} {d3} {d3}",
    ),
    *(
        "{d1-4} " + _NAME,
        _NAME + " {d1-4}",
        "{d1-3} {w2-8} road",
        _NAME + " Street in 19{d2}",
    ),
    *("19{d2}-1{d1}-2{d1}", "the Dr {w2-8}", "Mr and Mrs {w2-8}"),
    *(cue + " {w2-15}" for cue in SECRET_CUES),
    *(
        "key: {w2-9}",
        "password: {w2-8}",
        "token = {w2-9}",
        "secret. {W1}{w1-14}",
        "key {w12-15}",
    ),
]
_PREFIXES = ["", "{w1-9} ", "{w2-6}, ", "{W1}{w1-6} ", "{w2-9}. "]
_WRAPPERS = [("", "")] * 6 + [
    ("", ","),
    ("", "."),
    ("(", ")"),
    ('"', '"'),
    ("<", ">"),
    ("'", "',"),
]


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[1] == "o":
            return str(rng.randrange(rng.choice([10, 256, 256])))
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    return _PLACEHOLDER.sub(fill_placeholder, template)


def _generate_example(rng: random.Random) -> Example:
    text, spans = "", []
    for _ in range(2):
        text += _fill_template(rng.choice(_PREFIXES), rng)
        opening, closing = rng.choice(_WRAPPERS)
        if rng.random() < 0.1:
            closing += rng.choice(string.punctuation) * rng.randint(1, 3)
        if rng.random() < 0.45:
            text += (
                f"{opening}{_fill_template(rng.choice(NON_PII_FORMATS), rng)}{closing} "
            )
            continue
        kind = rng.choice(list(FORMATS))
        cues, formats = FORMATS[kind]
        if kind in _KINDS_REQUIRING_CUE or rng.random() < 0.25:
            text += rng.choice(cues) + " "
        value = _fill_template(rng.choice(formats), rng)
        start = len(text + opening)
        spans.append((kind, start, start + len(value)))
        # The end of a name is ambiguous if a capitalised word follows or the line is all uppercase.
        if kind == "person" and not closing:
            closing = _fill_template(" {w1-8}", rng)
        text += f"{opening}{value}{closing} "
    text += _fill_template("{w0-7}", rng)
    use_uppercase = rng.random() < 0.1 and all(kind != "person" for kind, _, _ in spans)
    return (text.upper() if use_uppercase else text), spans


def generate_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate ``count`` short labelled lines, each with two values that may or may not be PII."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]
