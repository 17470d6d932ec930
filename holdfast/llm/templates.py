"""Tokenise texts into templates, with typed placeholders for numbers, units and names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, transform, when, zip_with

from holdfast.llm.documents import find_all_matches

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"

# Matches words, numbers with their separators, and currency, percent and degree symbols.
TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,:/][0-9]+){0,8}|[$€£¥%°]"

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of currency, ratio, length, mass, volume, time, speed and temperature.
UNITS = """
    $ € £ ¥ cent cents dollar dollars euro euros pound pounds yen % percent
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers
    centimetre centimetres kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs ton tons tonne tonnes
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph ° degree degrees celsius fahrenheit kelvin
""".split()

# English words that are often capitalised at the start of a sentence. Never masked as names.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can did do does each every find for from
    given he her his how if in is it its let of on she so solve suppose that the their then there
    these they this to was we what when where which while who why with you
""".split()


def with_template(texts: DataFrame, mask_names: bool = True) -> DataFrame:
    """Replace ``text`` with its lower-cased ``tokens`` and a ``template`` of the same length.

    Punctuation and whitespace are dropped. A word counts as a name if it starts with an upper-case
    letter followed by a lower-case one, regardless of position, so masking is context-independent.
    """

    def mask_token(raw_token: Column, token: Column) -> Column:
        is_number = F.ascii(token).between(ord("0"), ord("9")) | token.isin(
            NUMBER_WORDS
        )
        masked = when(is_number, NUMBER).when(token.isin(UNITS), UNIT)
        if mask_names:
            is_capitalised = (raw_token != token) & raw_token.rlike(
                r"^\p{Lu}\p{M}*\p{Ll}"
            )
            masked = masked.when(is_capitalised & ~token.isin(SENTENCE_OPENERS), NAME)
        return masked.otherwise(token)

    return (
        texts.withColumn("spelled", find_all_matches("text", TOKEN_PATTERN))
        .withColumn("tokens", transform("spelled", lambda token: lower(token)))
        .withColumn("template", zip_with("spelled", "tokens", mask_token))
        .drop("text", "spelled")
    )
