"""Statistical randomness tests for short tokens, implemented as column expressions.

Each token is interpreted in the smallest known encoding that contains all its characters. Three statistics measure its
deviation from uniformly random symbols of that encoding, each standardized to mean 0 and variance 1 for random tokens.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.llm.corpus import bind

# Character classes of the encodings used for secret keys, ordered by ascending alphabet size.
TOKEN_ENCODINGS = {
    "hex": (string.digits, "abcdef"),
    "upper_hex": (string.digits, "ABCDEF"),
    "base32": (string.ascii_uppercase, "234567"),
    "lower_base32": (string.ascii_lowercase, "234567"),
    "base36": (string.digits, string.ascii_lowercase),
    "upper_base36": (string.digits, string.ascii_uppercase),
    "base62": (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64": (string.ascii_uppercase, string.ascii_lowercase, string.digits, "+/"),
    "base64url": (string.ascii_uppercase, string.ascii_lowercase, string.digits, "-_"),
}

# Matches one run of consecutive characters from the same class.
_CHAR_CLASS_RUN_PATTERN = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of the token's `encoding` and its `uniformity`, `runs` and `serial` statistics.

    The result is null if no encoding matches, or if the token has a single character class, like a word or a number.
    """

    def compute_stats(encoding: Column) -> Column:
        symbols = F.transform(
            F.split(token, ""), lambda char: F.position(char, encoding["alphabet"]) - 1
        )
        n = F.length(token).cast("double")
        k = F.length(encoding["alphabet"]).cast("double")
        return F.when(
            encoding.isNotNull(),
            F.struct(
                encoding["name"].alias("encoding"),
                _uniformity_statistic(token, encoding["alphabet"], n, k).alias(
                    "uniformity"
                ),
                _runs_statistic(token, encoding, n).alias("runs"),
                bind(symbols, lambda values: _serial_correlation(values, n, k)).alias(
                    "serial"
                ),
            ),
        )

    return F.when(
        F.regexp_count(token, F.lit(_CHAR_CLASS_RUN_PATTERN)) > 1,
        bind(_detect_encoding(token), compute_stats),
    )


def non_random_p_value(token: Column, min_effect: float) -> Column:
    """Return the p-value for the hypothesis that the token is not random, or null if `run_randomness_tests` is null.

    The statistics of names, paths and counters deviate from 0 by at least `min_effect * sqrt(length)`. The p-value is
    the probability that such a token scores at least as close to 0 as this one. It decreases as random tokens get
    longer, so short tokens must pass the tests by a wider margin.
    """

    def compute_p_value(stats: Column) -> Column:
        distance = F.hypot(F.hypot(stats["uniformity"], stats["runs"]), stats["serial"])
        return bind(distance - min_effect * F.sqrt(F.length(token)), _normal_cdf)

    return bind(run_randomness_tests(token), compute_p_value)


def benjamini_hochberg(results: Column, false_discovery_rate: float) -> Column:
    """Filter an array of structs to those significant under Benjamini-Hochberg. The first struct field must be `p`."""

    def select_significant(ranked: Column) -> Column:
        def rank_if_within_threshold(result: Column, i: Column) -> Column:
            return F.when(
                result["p"] * F.size(ranked) <= false_discovery_rate * (i + 1), i + 1
            )

        return F.slice(
            ranked,
            1,
            F.coalesce(
                F.array_max(F.transform(ranked, rank_if_within_threshold)), F.lit(0)
            ),
        )

    return bind(
        F.sort_array(F.filter(results, lambda result: result["p"].isNotNull())),
        select_significant,
    )


def _detect_encoding(token: Column) -> Column:
    """Return the encoding's `name`, `alphabet`, and the probabilities that 2 and 3 random symbols share a class."""
    candidates = []
    for name, char_classes in TOKEN_ENCODINGS.items():
        alphabet = "".join(char_classes)
        class_probs = [len(chars) / len(alphabet) for chars in char_classes]
        encoding = F.struct(
            F.lit(name).alias("name"),
            F.lit(alphabet).alias("alphabet"),
            F.lit(sum(prob**2 for prob in class_probs)).alias("two_alike"),
            F.lit(sum(prob**3 for prob in class_probs)).alias("three_alike"),
        )
        candidates.append(
            F.when(~token.rlike("[^" + alphabet.replace("-", r"\-") + "]"), encoding)
        )
    return F.coalesce(*candidates)


def _uniformity_statistic(
    token: Column, alphabet: Column, n: Column, k: Column
) -> Column:
    """Return Pearson's chi-squared of the symbol counts, standardized by its exact mean and variance for `n` draws."""

    def add_squared_count(acc: Column, symbol: Column) -> Column:
        return acc + F.pow(n - F.length(F.replace(token, symbol, F.lit(""))), 2)

    chi_squared = (
        F.aggregate(F.split(alphabet, ""), F.lit(0.0), add_squared_count) * k / n - n
    )
    return (chi_squared - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))


def _runs_statistic(token: Column, encoding: Column, n: Column) -> Column:
    """Return the z-score of the number of digit, uppercase, lowercase and punctuation runs, assuming random symbols."""
    p_two = encoding["two_alike"]
    p_three = encoding["three_alike"]
    mean = 1 + (n - 1) * (1 - p_two)
    variance = (n - 1) * p_two * (1 - p_two) + 2 * (n - 2) * (p_three - p_two * p_two)
    return (F.regexp_count(token, F.lit(_CHAR_CLASS_RUN_PATTERN)) - mean) / F.sqrt(
        variance
    )


def _serial_correlation(symbols: Column, n: Column, k: Column) -> Column:
    """Return the lag-1 autocorrelation of the symbol values, multiplied by the square root of the number of pairs."""
    mean, variance = (k - 1) / 2, (k * k - 1) / 12

    def lag_products(centered: Column) -> Column:
        return F.transform(
            centered,
            lambda value, i: value * F.coalesce(F.get(centered, i + 1), F.lit(0.0)),
        )

    products = bind(F.transform(symbols, lambda symbol: symbol - mean), lag_products)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product) / (
        variance * F.sqrt(n - 1)
    )


def _normal_cdf(z: Column) -> Column:
    """Approximate the normal CDF to within 0.00015 with Page's logistic formula (Applied Statistics 26, 1977)."""
    return 1 / (1 + F.exp(-z * (1.5976 + 0.070566 * z * z)))
