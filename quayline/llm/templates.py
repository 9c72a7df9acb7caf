"""Column expressions that convert text to a template by masking numbers, names and units with typed placeholders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
# Units of currency, length, mass, volume and time: symbols and fixed forms, then nouns pluralised with "s".
_UNIT_SIGNS = "% $ € £ ¥ ° percent mm cm km ft yd mph kph mg kg lb lbs oz ml inch inches foot feet".split()
_UNIT_NOUNS = """dollar euro cent pound millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard
    mile milligram gram kilogram ounce ton tonne milliliter millilitre liter litre gallon pint cup second minute hour
    day week month year degree""".split()
UNITS = [*_UNIT_SIGNS, *_UNIT_NOUNS, *(f"{noun}s" for noun in _UNIT_NOUNS)]

# Unicode ranges for Han characters. Chinese and Japanese have no spaces, so each character is a separate token.
_HAN = r"\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}"
_WORD_PATTERN = rf"[a-z[\p{{L}}\p{{M}}&&[^{_HAN}]]]+"
_TOKEN_PATTERN = rf"{_WORD_PATTERN}|[0-9]+(?:[.,][0-9]+){{0,6}}|[%$€£¥°{_HAN}]"
_CAPITALISED_PATTERN = r"^\p{Lu}\p{M}*\p{Ll}"


def with_template(df: DataFrame, detect_names: Column) -> DataFrame:
    """Replace ``text`` with equal-length arrays of lowercase ``words`` and ``template`` tokens, dropping punctuation.

    Capitalised words are masked as names in rows where ``detect_names`` is true; all-caps words are not. Each Han
    character is treated as a word.
    """

    def mask_token(token: Column, word: Column) -> Column:
        placeholder = F.when(word.isin(UNITS), UNIT).otherwise(NUMBER)
        return (
            F.when(word.isin([*UNITS, *NUMBER_WORDS]) | (word < ":"), placeholder)
            .when(
                (token != word) & detect_names & token.rlike(_CAPITALISED_PATTERN), NAME
            )
            .otherwise(word)
        )

    return (
        df.withColumn("tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0))
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("tokens", "words", mask_token))
        .drop("text", "tokens")
    )


def is_placeholder(token: Column) -> Column:
    return token.startswith("<")
