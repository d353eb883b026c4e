"""Jobs over review text files read line by line (``review_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasswing.operators import text as TX
from glasswing.session import scratch_path
from glasswing.sources.tables import read_unique

KEY = ["path", "line_no"]
VOCAB_SIZE = 5000
MAX_LEN = 128


def samples(spark: SparkSession, root: str) -> DataFrame:
    return TX.ingest_lines(read_unique(spark, root, "review_lines"))


def review_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the labelled samples and return them as read back."""
    path = out or scratch_path(spark, "reviews")
    samples(spark, root).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def vocab(spark: SparkSession, root: str) -> DataFrame:
    return TX.build_vocab(samples(spark, root).where(F.col("split") == "train"), VOCAB_SIZE)


def build_vocab(spark: SparkSession, root: str) -> DataFrame:
    return vocab(spark, root)


def _encoded(spark, root):
    v = vocab(spark, root)
    return TX.encode(samples(spark, root), TX.vocab_dict(v), KEY + ["split", "label"], MAX_LEN), v


def encode_corpus(spark: SparkSession, root: str) -> DataFrame:
    return _encoded(spark, root)[0]


def decode_corpus(spark: SparkSession, root: str) -> DataFrame:
    seqs, v = _encoded(spark, root)
    return TX.decode(seqs, TX.vocab_dict(v), KEY)


def sequence_lengths(spark: SparkSession, root: str) -> DataFrame:
    return TX.sequence_lengths(encode_corpus(spark, root))


def padding_ratio(spark: SparkSession, root: str) -> DataFrame:
    return TX.padding_ratio(encode_corpus(spark, root))


def token_frequencies(spark: SparkSession, root: str) -> DataFrame:
    seqs, v = _encoded(spark, root)
    return TX.token_frequencies(seqs, v)


def vocab_coverage(spark: SparkSession, root: str) -> DataFrame:
    return TX.vocab_coverage(encode_corpus(spark, root))


def zipf_slope(spark: SparkSession, root: str) -> DataFrame:
    return TX.zipf_slope(encode_corpus(spark, root))


def token_fertility(spark: SparkSession, root: str) -> DataFrame:
    return TX.token_fertility(samples(spark, root))


def unknown_rate(spark: SparkSession, root: str) -> DataFrame:
    return TX.unknown_rate(encode_corpus(spark, root), KEY)


# Reference SQL (DuckDB, tables as views under their names).  DuckDB's regular
# expressions take \\s as ASCII white space, so the Unicode white space set is spelled out.
_SPACE = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_SAMPLES = f"""
l AS (SELECT DISTINCT ON (path, line_no) * FROM review_lines),
c AS (SELECT path, line_no, regexp_replace(regexp_replace(line, '\ufffd', '', 'g'),
                                           '^{_SPACE}+|{_SPACE}+$', '', 'g') AS text FROM l),
smp AS (SELECT path, line_no, regexp_extract(path, '^reviews/([^/]+)/', 1) AS split,
               CASE WHEN regexp_extract(path, '([^/]*)$', 1) LIKE 'positive%' THEN 1
                    WHEN regexp_extract(path, '([^/]*)$', 1) LIKE 'negative%' THEN 0 END AS label, text
        FROM c WHERE length(text) > 0)
"""

REVIEW_INGEST_SQL = f"WITH {_SAMPLES} SELECT path, line_no, split, CAST(label AS INTEGER) AS label, text FROM smp"

BUILD_VOCAB_SQL = f"""
WITH {_SAMPLES},
t AS (SELECT unnest(regexp_extract_all(lower(text), '[a-z0-9]+')) AS token FROM smp WHERE split = 'train'),
tc AS (SELECT token, count(*) AS n FROM t GROUP BY token),
r AS (SELECT token, CAST(row_number() OVER (ORDER BY n DESC, token) + 3 AS INTEGER) AS id, n FROM tc)
SELECT * FROM (VALUES ('[PAD]', 0, NULL), ('[UNK]', 1, NULL), ('[CLS]', 2, NULL), ('[SEP]', 3, NULL)) v(token, id, count)
UNION ALL SELECT token, id, n FROM r WHERE id < {VOCAB_SIZE}
"""

_ENCODED = f"""
{_SAMPLES},
t AS (SELECT unnest(regexp_extract_all(lower(text), '[a-z0-9]+')) AS token FROM smp WHERE split = 'train'),
tc AS (SELECT token, count(*) AS n FROM t GROUP BY token),
voc AS (SELECT token, CAST(row_number() OVER (ORDER BY n DESC, token) + 3 AS INTEGER) AS id FROM tc),
words AS (SELECT * FROM voc WHERE id < {VOCAB_SIZE}),
tok AS (SELECT path, line_no, split, label, text, regexp_extract_all(lower(text), '[a-z0-9]+') AS toks FROM smp),
u AS (SELECT path, line_no, unnest(toks) AS token, unnest(range(len(toks))) AS pos FROM tok),
m AS (SELECT u.path, u.line_no, list(coalesce(words.id, 1) ORDER BY u.pos) AS ids
      FROM u LEFT JOIN words ON words.token = u.token GROUP BY u.path, u.line_no),
enc AS (SELECT tok.path, tok.line_no, tok.split, CAST(tok.label AS INTEGER) AS label, tok.text,
               list_resize(coalesce(m.ids[1:{MAX_LEN}], []), {MAX_LEN}, 0) AS ids
        FROM tok LEFT JOIN m USING (path, line_no)),
nz AS (SELECT unnest(list_filter(ids, lambda x: x <> 0)) AS id FROM enc),
idc AS (SELECT id, count(*) AS n FROM nz GROUP BY id)
"""

ENCODE_CORPUS_SQL = f"WITH {_ENCODED} SELECT path, line_no, split, label, CAST(ids AS INTEGER[]) AS ids FROM enc"

UNKNOWN_RATE_SQL = f"""
WITH {_ENCODED}
SELECT path, line_no, CAST(len(list_filter(ids, lambda x: x <> 0)) AS INTEGER) AS n_tokens,
  CAST(len(list_filter(ids, lambda x: x = 1)) AS INTEGER) AS n_unknown,
  CASE WHEN len(list_filter(ids, lambda x: x <> 0)) > 0
       THEN 100.0 * len(list_filter(ids, lambda x: x = 1)) / len(list_filter(ids, lambda x: x <> 0)) END AS pct
FROM enc
"""

PADDING_RATIO_SQL = f"""
WITH {_ENCODED},
p AS (SELECT split, sum(len(ids)) AS slots, sum(len(list_filter(ids, lambda x: x = 0))) AS padding FROM enc GROUP BY split)
SELECT split, CAST(slots AS BIGINT) AS slots, CAST(padding AS BIGINT) AS padding, 100.0 * padding / slots AS pct,
       100.0 * padding / slots > 50 AS warn
FROM p
"""

SEQUENCE_LENGTHS_SQL = f"""
WITH {_ENCODED},
lens AS (SELECT split, len(list_filter(ids, lambda x: x <> 0)) AS length FROM enc),
mx AS (SELECT split, max(length) AS mx FROM lens GROUP BY split),
g AS (SELECT lens.split, count(*) AS n, CAST(min(length) AS INTEGER) AS min, CAST(max(length) AS INTEGER) AS max,
             avg(length) AS mean, median(length) AS median, stddev_pop(length) AS sd,
             count(*) FILTER (WHERE length < 5) AS n_short, count(*) FILTER (WHERE length >= 0.95 * mx.mx) AS n_long
      FROM lens JOIN mx USING (split) GROUP BY lens.split)
SELECT split, n, min, max, mean, CAST(median AS DOUBLE) AS median, sd, n_short, n_long,
       n_short > 0.1 * n AS warn_short, n_long > 0.3 * n AS warn_long
FROM g
"""

TOKEN_FREQUENCIES_SQL = f"""
WITH {_ENCODED},
names AS (SELECT token, id FROM words
          UNION ALL SELECT * FROM (VALUES ('[PAD]', 0), ('[UNK]', 1), ('[CLS]', 2), ('[SEP]', 3)) v(token, id)),
r AS (SELECT id, n, CAST(row_number() OVER (ORDER BY n DESC, id) AS INTEGER) AS rank FROM idc)
SELECT rank, CAST(r.id AS INTEGER) AS id, names.token, r.n, 100.0 * r.n / (SELECT sum(n) FROM idc) AS pct
FROM r LEFT JOIN names USING (id) WHERE rank <= 15
"""

VOCAB_COVERAGE_SQL = f"""
WITH {_ENCODED},
a AS (SELECT sum(n) AS tokens, count(*) AS distinct_ids, min(id) AS min_id, max(id) AS max_id,
             count(*) FILTER (WHERE n = 1) AS hapax FROM idc)
SELECT CAST(tokens AS BIGINT) AS tokens, distinct_ids AS "distinct", CAST(min_id AS INTEGER) AS min_id,
  CAST(max_id AS INTEGER) AS max_id, hapax, 100.0 * hapax / distinct_ids AS hapax_pct,
  100.0 * hapax / distinct_ids > 60 AS warn
FROM a
"""

ZIPF_SLOPE_SQL = f"""
WITH {_ENCODED},
r AS (SELECT n, row_number() OVER (ORDER BY n DESC, id) AS rank FROM idc QUALIFY rank <= 200),
a AS (SELECT CAST(count(*) AS INTEGER) AS n_ids, regr_slope(ln(n), ln(rank)) AS s FROM r)
SELECT n_ids, CASE WHEN n_ids > 10 THEN s END AS slope, CASE WHEN n_ids > 10 THEN abs(s + 1) < 0.3 END AS is_zipfian FROM a
"""

DECODE_CORPUS_SQL = f"""
WITH {_ENCODED},
names AS (SELECT token, id FROM words UNION ALL SELECT '[UNK]', 1),
u2 AS (SELECT path, line_no, unnest(ids) AS id, unnest(range(len(ids))) AS pos FROM enc),
d AS (SELECT u2.path, u2.line_no, string_agg(names.token, ' ' ORDER BY u2.pos) AS text
      FROM u2 JOIN names USING (id) WHERE u2.id <> 0 GROUP BY u2.path, u2.line_no)
SELECT enc.path, enc.line_no, coalesce(d.text, '') AS text FROM enc LEFT JOIN d USING (path, line_no)
"""

TOKEN_FERTILITY_SQL = f"""
WITH {_SAMPLES},
f AS (SELECT length(text) / greatest(len(regexp_extract_all(lower(text), '[a-z0-9]+')), 1) AS f FROM smp)
SELECT count(*) AS n, avg(f) AS mean, min(f) AS min, max(f) AS max,
  CASE WHEN avg(f) < 2 THEN 'low' WHEN avg(f) > 8 THEN 'high' ELSE 'ok' END AS flag
FROM f
"""
