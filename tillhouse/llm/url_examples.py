"""Seed training data for the URL filter, for use until a team has collected its own labelled URLs.

URLs are generated from topic keywords on reserved example domains, so no real site is labelled as blocked. Both
classes use the same subdomains, TLDs and path patterns, so these carry no signal about the label.
"""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.expressions import nested_literal

# URL keywords for gambling, adult, drug, advertising, scam and piracy sites.
BLOCKED_TOPICS = (
    "casino poker bets betting jackpot slots roulette lottery",
    "adult porn xxx escort webcams nude erotic hookup",
    "pills viagra cialis steroids cheap-meds no-prescription",
    "ads adserver banner popup track tracker clicks affiliate",
    "spam link-farm backlinks payday-loan free-money win-prize replica phishing",
    "warez keygen cracked torrent",
)
# URL keywords for news, reference, technical, cultural, lifestyle and public-sector sites.
ALLOWED_TOPICS = (
    "news journal weather magazine report opinion gazette review",
    "wiki library dictionary archive university research science history",
    "docs manual tutorial software developer mathematics",
    "museum theatre literature music gallery poetry philosophy language",
    "recipes garden travel health family nature forum questions",
    "cooking reading hiking painting cycling knitting fishing photography",
    "teaching learning engineering nursing farming housing business careers",
    "council parliament statistics foundation",
)

_SUBDOMAINS = ("", "www.", "m.", "blog.")
_TLDS = ("com", "net", "org")
_NEUTRAL_PATHS = (
    "",
    "/",
    "/index.html",
    "/en/1024",
    "/de/57/",
    "/fr/386.html",
    "/es/90",
)


def build_seed_examples(spark: SparkSession) -> DataFrame:
    """Build ``url`` and ``blocked`` rows for each keyword: alone in the host, paired in the host, and in the path."""
    rows = []
    for blocked, topics in ((True, BLOCKED_TOPICS), (False, ALLOWED_TOPICS)):
        url_parts = zip(cycle(_SUBDOMAINS), cycle(_TLDS), cycle(_NEUTRAL_PATHS))
        for words in map(str.split, topics):
            for word, other in zip(words, [*words[1:], words[0]]):
                for name, folder in (
                    (word, ""),
                    (f"{word}-{other}", ""),
                    ("site", f"/{word}"),
                    (other, f"/{word}"),
                ):
                    for _ in _SUBDOMAINS:
                        subdomain, tld, path = next(url_parts)
                        url = f"https://{subdomain}{name}.example.{tld}{folder}{path}"
                        rows.append({"url": url, "blocked": blocked})
    examples = nested_literal(rows, "array<struct<url: string, blocked: boolean>>")
    return spark.range(1, numPartitions=1).select(F.inline(examples))
