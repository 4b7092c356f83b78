"""A small seed dataset of labelled URLs, for teams that have no training data of their own yet.

The URLs are synthetic. Both classes use the same subdomains, suffixes and paths, so that a model
learns the topic keywords rather than the URL structure.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    lit,
    pmod,
    sequence,
    split,
    when,
    xxhash64,
)

from chaintally.operators.frames import union_all

# Topics commonly excluded from training data: gambling, drugs, sex, spam, advertising and piracy.
BLOCKED_WORDS = """
    casino poker bets betting slots jackpot roulette lottery bingo gamble
    pills viagra cialis steroids pharmacy-deals
    adult porn xxx escort sexcam nudes hookup
    spam link-farm backlinks clickbait payday-loans replica giveaway
    ads adserver adclick track tracker popunder affiliate
    warez keygen cracked torrent malware phish
"""
# Topics of benign sites.
ALLOWED_WORDS = """
    news times journal magazine weather radio gazette
    wiki library archive museum history books poetry dictionary
    university school course research science physics biology maths
    docs developer software manual forum answers
    health clinic recipes kitchen garden travel maps roads music theatre film sports
    council government court charity foundation station transport
"""
# Neutral words and URL components that carry no signal about the label.
QUALIFIERS = "best top my online daily world city hub zone club pro plus 24 central"
SUBDOMAINS = "www m blog web static en app"
SUFFIXES = "com net org info io de fr es co.uk example.com example.net example.org"
SECTIONS = "en de fr es page post article index about item"
SYLLABLES = "ba ce di fo gu ha in ke la mo ne or pe ra sh st th ti un ve wa er en on"

_URLS_PER_WORD = 36


def _to_word_array(words: str) -> Column:
    return split(lit(" ".join(words.split())), " ")


def _pick_index(salt: str, num_choices: int) -> Column:
    return pmod(xxhash64(lit(salt), "word", "variant"), lit(num_choices)).cast("int")


def _pick_word(words: str, salt: str) -> Column:
    return _to_word_array(words)[_pick_index(salt, len(words.split()))]


def generate_seed_examples(spark: SparkSession) -> DataFrame:
    """Generate about 3,000 training examples with ``url`` and ``blocked`` columns."""
    one_row = spark.range(1, numPartitions=1)
    keywords = union_all(
        one_row.select(
            explode(_to_word_array(words)).alias("word"), lit(blocked).alias("blocked")
        )
        for words, blocked in ((BLOCKED_WORDS, True), (ALLOWED_WORDS, False))
    )
    variants = explode(sequence(lit(0), lit(_URLS_PER_WORD - 1)))

    word = col("word")
    template_id = col("variant") % 6
    qualifier = _pick_word(QUALIFIERS, "qualifier")
    brand = concat(*[_pick_word(SYLLABLES, f"syllable {i}") for i in range(3)])
    # Many legitimate sites have arbitrary names, so the model must treat unseen names as benign.
    site_name = (
        when(template_id == 0, word)
        .when(template_id == 1, concat_ws("-", qualifier, word))
        .when(template_id == 2, concat_ws("-", word, qualifier))
        .when((template_id == 3) & col("blocked"), concat(word, brand))
        .when((template_id == 4) & col("blocked"), concat_ws("-", brand, word))
        .otherwise(brand)
    )
    subdomain = when(
        _pick_index("has subdomain", 3) > 0, _pick_word(SUBDOMAINS, "subdomain")
    )
    host = concat_ws(".", subdomain, site_name, _pick_word(SUFFIXES, "suffix"))
    page_suffix = lit(["", "/", ".html"])[_pick_index("ending", 3)]
    page = concat(_pick_index("page", 10_000).cast("string"), page_suffix)
    url = concat_ws(
        "/", host, _pick_word(SECTIONS, "section"), when(template_id == 5, word), page
    )
    return keywords.withColumn("variant", variants).select(
        concat(lit("https://"), url).alias("url"), "blocked"
    )
