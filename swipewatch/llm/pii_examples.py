"""Synthetic annotated sentences for training the span model when no annotated corpus is available."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm.pii_candidates import luhn_sum

# Placeholders: # is a digit, ^ a digit from 2 to 9, ~ a hex digit, * a letter, ! a Luhn check digit.
# Each kind has its own templates and context prefixes. Kind None holds the non-PII examples.
_TEMPLATES = {
    "email": (
        "***** [at] ****** [dot] com",
        "****.*****(at)*****(dot)org",
        "****## at ****** dot net",
        "****** at *****.com",
        "*****{at}*******.de",
        "****.**** @ ******.fr",
    ),
    "ip": (
        "2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
        "2~~~:~~~:~:~~:~~~~:~~~:~~~~:~",
        "2~~~:~~~::~~~~:~~",
        "2~~~:~~~::#",
        "fe80::~~~~:~~~:~~~~:~~~~",
    ),
    "card": (
        "37############!",
        "34## ###### ####!",
        "36##-######-###!",
        "4###########!",
        "4###.####.####.###!",
        "5###.####.####.###!",
        "^##############!",
        "^### #### #### ###!",
        "^###-####-####-###!",
    ),
    "phone": (
        "(^##) ^##-####",
        "^##-^##-####",
        "^##.^##.####",
        "^## ^## ####",
        "0^ ## ## ## ##",
        "0^# #### ####",
        "0^##/#######",
        "+1 (###) ^##-####",
        "+## ## #### ####",
    ),
    None: (
        "20##-0^-1#",
        "1#.0^.20##",
        "19##-20##",
        "^# ### ###",
        "^##.###.###",
        "^#.######",
        "^###.####",
        "1#########",
        "1############",
        "978##########",
        "^#######",
        "^#########",
        "^###########",
        "^###############",
        "^####################!",
        "^############### ###############!",
        "19## 20## 19## 20##",
        "^# ^# ^# ^#",
        "^##.3##.###.###",
        "1#:3#:4#",
        "~~:~~:~~:~~:~~:~~",
        "**** at *****.****",
        "****** at ****.***",
        "+^.###",
        "~~~*##############*~~~~",
    ),
}
_CONTEXT_PREFIXES = {
    "email": ("Write to", "Contact:", "mail"),
    "ip": ("login from", "The server is", "IP"),
    "card": ("Paid by card", "Visa", "credit card no."),
    "phone": ("Call me on", "Tel.", "phone:"),
    None: (
        "Order",
        "invoice no.",
        "ISBN",
        "serial",
        "version",
        "tracking",
        "Total:",
        "timestamp",
    ),
}
# These are PII after a prefix of their own kind, and non-PII after a prefix of kind None.
_AMBIGUOUS_TEMPLATES = {
    "card": ("4##############!",),
    "phone": ("^#########", "^##-^##-####"),
}


def _build_cases() -> list[tuple[str | None, str, str]]:
    base_cases = [
        (kind, prefix, template)
        for kind, templates in _TEMPLATES.items()
        for template in templates
        for prefix in (*_CONTEXT_PREFIXES[kind], "", "*****", "*** ****,")
    ]
    ambiguous_cases = [
        (kind, prefix, template)
        for pii_kind, templates in _AMBIGUOUS_TEMPLATES.items()
        for template in templates
        for kind in (pii_kind, None)
        for prefix in _CONTEXT_PREFIXES[kind]
    ]
    return base_cases + ambiguous_cases


def _fill_template(template: Column, seed: Column) -> Column:
    alphabets = {
        "#": "0123456789",
        "^": "23456789",
        "~": "0123456789abcdef",
        "*": "aeioulmnrst",
    }
    alphabet_map = F.create_map(
        *[F.lit(part) for pair in alphabets.items() for part in pair]
    )

    def sample_character(symbol: Column, idx: Column) -> Column:
        alphabet = F.coalesce(F.try_element_at(alphabet_map, symbol), symbol)
        char_idx = F.pmod(F.hash(seed, idx), F.greatest(F.length(alphabet), F.lit(1)))
        return F.substring(alphabet, char_idx + 1, 1)

    return F.array_join(F.transform(F.split(template, ""), sample_character), "")


def _with_check_digit(value: Column) -> Column:
    check_digit = F.pmod(-luhn_sum(F.replace(value, F.lit("!"), F.lit("0"))), F.lit(10))
    return F.replace(value, F.lit("!"), check_digit.cast("string"))


def generate_synthetic_examples(
    spark: SparkSession, examples_per_case: int = 16
) -> DataFrame:
    """Generate rows of ``text`` and its PII ``spans``, each with ``kind``, ``start`` and ``end``."""
    cases = _build_cases()
    cases_array = F.from_json(F.lit(json.dumps(cases)), "array<array<string>>")
    case = cases_array[(F.col("id") % len(cases)).cast("int")]
    parts_df = spark.range(len(cases) * examples_per_case).select(
        case[0].alias("kind"),
        F.ltrim(F.concat(_fill_template(case[1], -F.col("id")), F.lit(" "))).alias(
            "lead"
        ),
        _with_check_digit(_fill_template(case[2], F.col("id"))).alias("value"),
        F.lit(["", ".", " or so.", ", and"])[F.pmod(F.hash("id"), F.lit(4))].alias(
            "tail"
        ),
    )
    end = F.length("lead") + F.length("value")
    span = F.struct("kind", F.length("lead").alias("start"), end.alias("end"))
    return parts_df.select(
        F.concat("lead", "value", "tail").alias("text"),
        F.array_compact(F.array(F.when(F.col("kind").isNotNull(), span))).alias(
            "spans"
        ),
    )
