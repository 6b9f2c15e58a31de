"""Credential-shape scan over document text.

Text is cut into tokens (maximal runs of characters that are neither white space nor a quote
mark), numbered from 0 per document. A token that is a secret or field reference is never
flagged; otherwise the first matching rule names it. Everything runs as built-in array and
regex expressions per document, so the scan stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Token pattern: runs of characters other than white space and the quote marks " ' `.
TOKEN = r"""(?U)[^\s"'`]+"""
# What a reference to a secret or field looks like: a scheme and a name, a template, or a path.
NAMED_REFERENCE = r"(secret|field):.+|env:(/?[^/].*|/)"
TEMPLATE_REFERENCE = r"\{\{.+\}\}"
RESOURCE_REFERENCE = r"projects/[^/]+/secrets/[^/]+/versions/[^/]+"
STORE_REFERENCE = r"(env|gcp-sm|aws-sm|azure-kv|oci-vault)://.+"
REFERENCE = f"(?s)^({NAMED_REFERENCE}|{TEMPLATE_REFERENCE}|{RESOURCE_REFERENCE}|{STORE_REFERENCE})\\z"
# Words that introduce an inline token (any letter case).
AUTH_SCHEMES = ["bearer", "basic", "token"]
# Key prefixes of well-known credential formats (case-sensitive).
KNOWN_PREFIXES = ["sk_", "sk-", "AKIA", "ghp_", "xox"]
HIGH_ENTROPY = r"^[A-Za-z0-9+/_=-]{24,}$"


def _rule(tok: Column, prev: Column) -> Column:
    prefixed = F.lit(False)
    for p in KNOWN_PREFIXES:
        prefixed = prefixed | tok.startswith(p)
    entropy = tok.rlike(HIGH_ENTROPY) & tok.rlike("[0-9]") & tok.rlike("[A-Za-z]")
    return (
        F.when(tok.rlike(REFERENCE), F.lit(None))
        .when(F.coalesce(F.lower(prev).isin(*AUTH_SCHEMES), F.lit(False)), F.lit("auth_scheme"))
        .when(tok.contains("-----BEGIN"), F.lit("pem"))
        .when(prefixed, F.lit("known_prefix"))
        .when(entropy, F.lit("high_entropy"))
    )


def _candidate(tok: Column, prev: Column) -> Column:
    """Cheap test that keeps every token a rule could flag (the rest are never exploded)."""
    prefixed = F.lit(False)
    for p in KNOWN_PREFIXES:
        prefixed = prefixed | tok.startswith(p)
    return (
        (F.length(tok) >= 24)
        | prefixed
        | tok.contains("-----BEGIN")
        | F.coalesce(F.lower(prev).isin(*AUTH_SCHEMES), F.lit(False))
    )


def credential_scan(documents: DataFrame) -> DataFrame:
    docs = documents.filter(F.col("text").isNotNull()).select("doc_id", F.regexp_extract_all("text", F.lit(TOKEN), 0).alias("toks"))
    indexed = F.transform(
        "toks",
        lambda t, i: F.struct(i.alias("i"), t.alias("tok"), F.when(i > 0, F.element_at("toks", i)).alias("prev")),
    )
    candidates = F.filter(indexed, lambda s: _candidate(s["tok"], s["prev"]))
    exploded = docs.select("doc_id", F.explode(candidates).alias("t"))
    flagged = exploded.select(
        "doc_id", F.col("t.i").cast("int").alias("token_index"), _rule(F.col("t.tok"), F.col("t.prev")).alias("rule")
    )
    return flagged.filter(F.col("rule").isNotNull())


# Reference SQL (DuckDB) over documents. Tokens are split on ASCII white space and quotes.
CREDENTIAL_SCAN_SQL = r"""
WITH d AS (SELECT doc_id, regexp_extract_all(text, '[^\s"''`]+') AS toks FROM documents WHERE text IS NOT NULL),
t AS (SELECT doc_id, toks, unnest(range(CAST(len(toks) AS BIGINT))) AS i FROM d),
x AS (SELECT doc_id, CAST(i AS INTEGER) AS token_index, toks[i + 1] AS tok, CASE WHEN i > 0 THEN toks[i] END AS prev FROM t),
r AS (SELECT doc_id, token_index, CASE
    WHEN ((starts_with(tok, 'secret:') OR starts_with(tok, 'field:')) AND split_part(tok, ':', 2) || split_part(tok, ':', 3) <> '')
      OR (starts_with(tok, 'env:') AND tok <> 'env:' AND NOT starts_with(tok, 'env://')) OR regexp_full_match(tok, '\{\{.+\}\}')
      OR regexp_full_match(tok, 'projects/[^/]+/secrets/[^/]+/versions/[^/]+')
      OR regexp_full_match(tok, '(env|gcp-sm|aws-sm|azure-kv|oci-vault)://.+') THEN NULL
    WHEN lower(prev) IN ('bearer', 'basic', 'token') THEN 'auth_scheme'
    WHEN contains(tok, '-----BEGIN') THEN 'pem'
    WHEN starts_with(tok, 'sk_') OR starts_with(tok, 'sk-') OR starts_with(tok, 'AKIA') OR starts_with(tok, 'ghp_') OR starts_with(tok, 'xox') THEN 'known_prefix'
    WHEN regexp_full_match(tok, '[A-Za-z0-9+/_=-]{24,}') AND regexp_matches(tok, '[0-9]') AND regexp_matches(tok, '[A-Za-z]') THEN 'high_entropy'
  END AS rule FROM x)
SELECT * FROM r WHERE rule IS NOT NULL
"""
