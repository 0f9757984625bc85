"""Labelled examples that the URL and secret filters start from.

All of them are made up: real documents give the words around a value, and the
values are digests in the forms that keys, checksums and file names have.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.secrets import candidates
from pricelens.llm.url_filter import url_host

# Words of hosts and paths that nobody wants in a corpus: gambling, fake goods and drugs, loans, pornography, adverts and spam.
UNWANTED_WORDS = ("ads", "adserver", "adult", "banner", "betting", "bets", "bingo", "cams", "casino", "escort", "jackpot", "linkfarm", "loans", "payday",
                  "pharma", "pills", "poker", "popunder", "porn", "replica", "roulette", "slots", "spam", "track", "tracker",
                  "viagra", "xxx")
# Words that hosts of every kind use.
ORDINARY_WORDS = ("art", "best", "better", "big", "bike", "blue", "book", "car", "cheap", "city", "click", "club", "code", "daily", "data", "day",
                  "design", "family", "film", "first", "food", "free", "game", "garden", "green", "health", "help", "history", "house", "job",
                  "kitchen", "library", "list", "live", "local", "market", "music", "museum", "new", "news", "night", "north", "old", "online",
                  "open", "photo", "play", "portal", "review", "river", "school", "science", "shop", "site", "sport", "star", "store", "team",
                  "top", "train", "travel", "tube", "web", "weather", "wine", "win", "work", "world")
# Names that no list holds are put together from these.
SYLLABLES = ("ac", "age", "ba", "berg", "bri", "cas", "cher", "cle", "con", "der", "doc", "er", "est", "fa", "fi", "ford", "gra", "hol", "ian", "ics",
             "in", "ka", "lan", "mate", "mer", "nor", "nu", "ol", "phy", "pi", "po", "pre", "qui", "ras", "rest", "ry", "sta", "tea", "ter", "the",
             "tion", "tle", "tor", "tre", "un", "ver", "vil", "wil", "yor", "zen")


def _draws(id_col: str) -> Callable[..., Column]:
    """A function that takes one of its arguments, drawn anew for each row and call."""
    calls = count()

    def one_of(*choices: Column | str) -> Column:
        number = F.pmod(F.xxhash64(id_col, F.lit(next(calls))), F.lit(len(choices))) + 1
        return F.element_at(F.array(*[F.lit(c) if isinstance(c, str) else c for c in choices]), number.cast("int"))

    return one_of


def url_examples(pages: DataFrame, url_col: str = "url", rows: int = 6_000, made: int = 12_000,
                 unwanted: Sequence[str] = UNWANTED_WORDS, ordinary: Sequence[str] = ORDINARY_WORDS) -> DataFrame:
    """``url`` and ``unwanted`` (1 or 0): ``made`` URLs put together from words, and up to ``rows`` URLs of the pages.

    Both kinds of made URLs have the same forms, with hyphens, digits, ordinary
    words and names that no list holds; only the unwanted ones have an unwanted word, in the host or
    in the path. URLs of the pages count as unwanted where such a word stands by itself in the host.
    """
    one_of = _draws("id")
    bad = F.col("id") % 2 == 1
    by_page = F.col("id") % 8 < 2  # of these, the path tells

    def ordinary_name() -> Column:
        """A word, a new name, or one that only begins or ends like an unwanted word."""
        return one_of(one_of(*ordinary), F.concat(*[one_of(*SYLLABLES) for _ in range(2)]), F.concat(*[one_of(*SYLLABLES) for _ in range(3)]),
                      F.concat(F.substring(one_of(*unwanted), 1, 2), one_of(*SYLLABLES)), F.concat(F.substring(one_of(*unwanted), 1, 3), one_of(*SYLLABLES)),
                      F.concat(one_of(*SYLLABLES), F.right(one_of(*unwanted), F.lit(3))))

    first, second, third = (ordinary_name() for _ in range(3))
    word = F.when(bad & ~by_page, one_of(*unwanted)).otherwise(first)
    number = F.pmod(F.xxhash64("id"), F.lit(1000)).cast("string")
    name = one_of(F.concat(word, F.lit("-"), second), F.concat(second, F.lit("-"), word), F.concat(word, second), F.concat(second, word), word,
                  F.concat(word, number), F.concat(second, F.lit("-"), word, F.lit("-"), number), F.concat(word, F.lit("."), second))
    page = F.concat(F.when(bad, one_of(*unwanted)).otherwise(third), one_of("/", ".html", F.concat(F.lit("-"), number, F.lit(".html")), F.concat(
        F.lit("/"), number)))
    plain = F.concat(one_of("", "en/", "de/", "fr/", "es/", F.concat(first, F.lit("/")), F.concat(third, F.lit("-"))), one_of("", number, F.concat(
        number, F.lit(".html"))))
    path = F.concat(F.lit("/"), F.when(by_page, page).otherwise(plain))
    built = pages.sparkSession.range(made).select(F.concat(
        one_of("http://", "https://", "https://www.", "https://m."), name, one_of(".example.", "."), one_of("com", "net", "org"), path).alias("url"),
        bad.cast("int").alias("unwanted"))
    sample = pages.select(F.col(url_col).alias("url")).na.drop().distinct().orderBy(F.xxhash64("url")).limit(rows)
    alone = rf"(^|[.-])({'|'.join(unwanted)})([.-]|$)"
    return sample.select("url", url_host(F.col("url")).rlike(alone).cast("int").alias("unwanted")).unionByName(built)


def secret_examples(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source",
                    rows: int = 2_000) -> DataFrame:
    """Labelled findings (candidate, before, after, path, secret) in the words of up to ``rows`` documents.

    Each document gives four secrets and six other values, as far as a search of the text finds them.
    """
    words = F.regexp_replace(F.substring(F.coalesce(text_col, F.lit("")), 1, 40), "[0-9]", "")
    some = documents.select(F.col(path_col).cast("string").alias("path"), words.alias("words"), F.xxhash64(id_col, text_col).alias("n")).orderBy(
        "n").limit(rows)
    one_of = _draws("n")
    seed = F.col("n").cast("string").cast("binary")
    digest, mixed = F.sha1(seed), F.translate(F.base64(F.unhex(F.sha2(seed, 256))), "=", "")
    plain, number = F.translate(mixed, "+/", "ab"), F.conv(F.substring(digest, 1, 12), 16, 10)
    letters = F.translate(mixed, "+/0123456789", "abQxRyTzKwPv")
    word = F.regexp_extract("words", r"\pL{4,}", 0)
    word = F.when(word == "", "none").otherwise(word)
    some_number = one_of(*[F.substring(number, 1, size) for size in (4, 5, 6, 7)])
    password = one_of(F.substring(mixed, 1, 8), F.substring(mixed, 1, 12), F.substring(letters, 1, 10), F.concat(
        F.substring(plain, 1, 5), F.lit("!"), F.substring(plain, 6, 4)), F.concat(F.lower(word), F.substring(number, 1, 3)), F.substring(digest, 1, 10))
    named = one_of(' token = "', ' api_key: "', ' secret="', " password=", " Authorization: Bearer ", ' TOKEN = "', ' access_key = "',
                   " auth_token: ", " API_KEY=", "?access_token=")
    anywhere = one_of(" ", " use ", " (", ' "', " export SERVICE=", " key ", " it is: ", " KEY=", "\n", " with ")
    examples = (
        (one_of(digest, F.md5(seed), mixed, F.upper(digest), digest), named, " ", 1),
        (F.concat(one_of("ghp_", "gho_", "AKIA", "sk-", "sk_live_", "xoxb-", "glpat-", "hf_", "npm_"), F.substring(plain, 1, 36)), anywhere, " ", 1),
        (password, one_of(" password=", ' password = "', " pwd: ", " API_KEY=", "?access_token=", " secret: '"), " ", 1),
        (password, one_of(" postgres://app:", " https://admin:", " mysql://root:", " redis://:", " amqp://worker:"), "@db.example/main", 1),
        (one_of(digest, F.md5(seed), F.concat(F.lit("IMG_"), number, F.lit(".jpeg")), F.concat(F.lit("www.example"), number, F.lit(".com/index.html")),
                F.concat(F.lit("report-"), number, F.lit("-version-2")), F.regexp_replace(F.md5(seed), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")),
         one_of(" ", " commit ", " sha1 ", " md5: ", " see ", ' id="', " (", " checksum ", " file=", "?page=", " COMMIT="), " ", 0),
        (F.concat(F.lit("your_token_here_"), F.substring(number, 1, 3)), named, " ", 0),
        (one_of(word, word, "optional", "mandatory", "Administration", "username", "field", "required"),
         one_of(" password: ", " token: ", " the secret: ", " password=", " credentials: "), " ", 0),
        (some_number, one_of(" tokens: ", " max_tokens=", ' "max_tokens": ', " n_secrets = ", " token_count: ", " api_key_length=", " token_id: ",
                             " passwords: ", " total_tokens = ", " API keys: "), one_of(" ", ",", "\n", " per document"), 0),
        (F.concat(one_of("lexer", "self", "config", "request", "settings", "os", "parser", "session", "client", word), F.lit("."),
                  one_of("next_token", "token", "environ", "get", "API_KEY", "headers", "pop", "read", "create_secret", "password")),
         one_of(" token = ", " secret=", " password = ", " api_key=", " access_token: "), one_of("(", "()", '["', "\n", " ", ","), 0),
        (one_of("password", "passwd", "secret", "example", "your_password", "token"), one_of(" https://user:", " postgres://name:", " ftp://you:"), "@host.example", 0))
    made = some.select("path", F.explode(F.array(*[
        F.struct(value.alias("candidate"), F.concat("words", lead).alias("before"), (F.lit(after) if isinstance(after, str) else after).alias("after"),
                 F.lit(label).alias("secret")) for value, lead, after, label in examples])).alias("e"))
    return made.select("e.candidate", "e.before", "e.after", "path", "e.secret").filter(
        F.array_contains(candidates(F.concat("before", "candidate", "after")), F.col("candidate")))
