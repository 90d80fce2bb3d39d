"""Distinguish random tokens from structured ones using only Spark SQL functions.

A token's encoding is the smallest common alphabet that contains its characters. A battery of tests
checks the null hypothesis that the characters were drawn from it uniformly and independently, as in a
generated key (Knuth, "The Art of Computer Programming", volume 2, section 3.3.2). Names, paths and
placeholders fail these tests.

Statistical power is low for short tokens and high for long ones, so no single cutoff suits all.
The Benjamini-Hochberg procedure sets one per encoding and length bucket, over the distinct tokens of
the whole corpus. This bounds the expected fraction of real keys among the tokens rejected as non-random.
"""

import math
import re
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ordered by increasing size. All sizes are even, so the runs test can split an alphabet in half.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": digits + ascii_uppercase + ascii_lowercase + "+/",
    "base64url": digits + ascii_uppercase + ascii_lowercase + "-_",
}
# Normal tail approximation from Abramowitz and Stegun, "Handbook of Mathematical Functions", 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
# P-values are rounded up to a log-scale grid, so they can be ranked with a histogram of bounded size.
_LEVELS_PER_HALVING = 8
_SMALLEST_P = 1e-15


def with_p_values(tokens: DataFrame) -> DataFrame:
    """Add the `encoding` and randomness `p_value` of each `token`; both are null if no alphabet matches."""
    token = F.col("token")
    alphabet = F.col("alphabet")
    symbols = F.col("symbols")
    encoding_matches = (
        F.when(token.rlike(rf"\A[{re.escape(chars)}]{{2,}}\z"), name)
        for name, chars in ALPHABETS.items()
    )
    alphabet_map = F.create_map(
        *(F.lit(text) for entry in ALPHABETS.items() for text in entry)
    )
    midpoint = (F.length(alphabet) + 1) / 2
    centred_symbols = F.transform(
        F.split(token, ""), lambda char: F.position(char, alphabet) - midpoint
    )
    p_values = [
        symbol_uniformity_test(token, alphabet),
        class_uniformity_test(token, alphabet),
        runs_test(symbols),
        serial_correlation_test(symbols, F.length(alphabet)),
    ]
    # The Bonferroni correction is valid even though the tests are not independent.
    adjusted_p_value = F.when(
        alphabet.isNotNull(), F.least(len(p_values) * F.least(*p_values), F.lit(1.0))
    )
    return (
        tokens.withColumn("encoding", F.coalesce(*encoding_matches))
        .withColumn("alphabet", F.try_element_at(alphabet_map, F.col("encoding")))
        .withColumn("symbols", centred_symbols)
        .withColumn("p_value", adjusted_p_value)
        .drop("alphabet", "symbols")
    )


def filter_random_tokens(tokens: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Keep the rows (`token_hash`, `length`, `encoding`, `p_value`) for which randomness is not rejected."""
    stratum_cols = ["encoding", "length_class"]
    binned_tokens = tokens.filter("p_value IS NOT NULL").withColumns(
        {
            "length_class": F.floor(2 * F.log2("length")),
            "level": F.floor(
                -_LEVELS_PER_HALVING * F.log2(F.greatest("p_value", F.lit(_SMALLEST_P)))
            ),
        }
    )
    histogram = binned_tokens.groupBy(*stratum_cols, "level").agg(
        F.count_distinct("token_hash").alias("tokens")
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    rank_fraction = F.sum("tokens").over(
        stratum_window.orderBy(F.desc("level"))
    ) / F.sum("tokens").over(stratum_window)
    cutoffs = (
        histogram.withColumn("allowed", false_discovery_rate * rank_fraction)
        .filter(F.pow(0.5, F.col("level") / _LEVELS_PER_HALVING) <= F.col("allowed"))
        .groupBy(*stratum_cols)
        .agg(F.min("level").alias("cutoff"))
    )
    # Safe to broadcast: lengths fit in 31 bits, so there are at most 62 cutoffs per encoding.
    tokens_with_cutoffs = binned_tokens.join(F.broadcast(cutoffs), stratum_cols, "left")
    return tokens_with_cutoffs.filter("cutoff IS NULL OR level < cutoff").select(
        tokens.columns
    )


def symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test that all alphabet symbols are equally likely."""
    length = F.octet_length(token)
    alphabet_size = F.length(alphabet)
    counts = F.transform(
        F.split(alphabet, ""),
        lambda char: length - F.octet_length(F.replace(token, char)),
    )
    sum_of_squares = F.aggregate(
        counts, F.lit(0.0), lambda acc, count: acc + F.pow(count, 2)
    )
    return _chi_squared_tail(
        sum_of_squares * alphabet_size / length - length, alphabet_size - 1
    )


def class_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value for the counts of digits, uppercase letters and other characters.

    Unlike the per-symbol test, this retains its power on short tokens.
    """
    statistic, n_classes = F.lit(0.0), F.lit(0)
    for pattern in ("[0-9]", "[A-Z]", "[^0-9A-Z]"):
        class_prob = F.regexp_count(alphabet, F.lit(pattern)) / F.length(alphabet)
        expected = class_prob * F.octet_length(token)
        deviation = F.try_divide(
            F.pow(F.regexp_count(token, F.lit(pattern)) - expected, 2), expected
        )
        statistic = statistic + F.coalesce(deviation, F.lit(0.0))
        n_classes = n_classes + F.sign(class_prob)
    return _chi_squared_tail(statistic, n_classes - 1)


def runs_test(symbols: Column) -> Column:
    """Return the p-value for the number of runs above and below the alphabet's midpoint."""
    return _autocorrelation_test(
        F.transform(symbols, lambda symbol: F.sign(symbol)), F.lit(1.0)
    )


def serial_correlation_test(symbols: Column, alphabet_size: Column) -> Column:
    """Return the p-value for the correlation between consecutive symbols."""
    return _autocorrelation_test(symbols, (alphabet_size * alphabet_size - 1) / 12)


def _autocorrelation_test(values: Column, variance: Column) -> Column:
    """Return the two-sided p-value for lag-1 autocorrelation.

    For independent zero-mean values, the sum of products of adjacent values is approximately normal.
    """
    n_pairs = F.size(values) - 1
    products = F.zip_with(
        F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), lambda x, y: x * y
    )
    total = F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    return 2 * _normal_tail(F.abs(total) / variance / F.sqrt(n_pairs))


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the upper-tail probability (Wilson-Hilferty): the statistic's cube root is nearly normal."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    def survival_function(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        series = reduce(
            lambda acc, coefficient: (acc + coefficient) * t,
            reversed(_TAIL_COEFFICIENTS),
            F.lit(0.0),
        )
        tail_prob = series * F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        return F.when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    # Bind the argument to a lambda variable so it is evaluated once, however often the formula uses it.
    return F.transform(F.array(z_score), survival_function)[0]
