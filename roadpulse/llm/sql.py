"""DuckDB reference queries that the tests use to validate the output of the corpus jobs."""

_FOLDED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATES = f"""
WITH hashed AS (SELECT doc_id, sha256({_FOLDED}) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_FOLDED}, {_WORD}) AS w FROM documents),
sets AS (
    SELECT doc_id, CASE WHEN len(w) < 2 THEN w
                        ELSE list_distinct([pair[1] || ' ' || pair[2] FOR pair IN list_zip(w[:-2], w[2:])]) END AS s
    FROM words),
shingles AS (SELECT doc_id, len(s) AS n, unnest(s) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
SELECT doc_id, any_value(len(s)) AS n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM reached JOIN sets USING (doc_id) GROUP BY doc_id
"""

QUALITY_RULES = f"""
WITH
split AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS t, regexp_extract_all(t, {_WORD}) AS w,
           [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents),
words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM words),
repeated AS (SELECT * FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id),
measured AS (
    SELECT doc_id, host, len(w) AS n_words, length(regexp_replace(t, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
           n_lines - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 25 * n_words OR 100 * n_dup_lines > 50 * n_lines AS rules_failed
    FROM split LEFT JOIN covered USING (doc_id)),
hosts AS (
    SELECT host, count(*) AS host_docs, count(*) FILTER (rules_failed) AS failures FROM measured GROUP BY host),
moments AS (
    SELECT count(*) AS k, sum(failures) / sum(host_docs) AS mean,
           sum(host_docs) - sum(host_docs * host_docs) / sum(host_docs) - (k - 1) AS leverage,
           (sum(failures * failures / host_docs) - sum(failures) * mean) / (mean * (1 - mean)) - (k - 1) AS excess
    FROM hosts WHERE host IS NOT NULL),
prior AS (
    SELECT mean, CASE WHEN mean IN (0, 1) OR k < 2 OR leverage <= 0 THEN 2 WHEN excess <= 0 THEN 1000
                      ELSE least(greatest(leverage / excess - 1, 2), 1000) END AS weight
    FROM moments),
judged AS (
    SELECT host, host_docs, if(host IS NULL, NULL, (failures + mean * weight) / (host_docs + weight)) AS rate,
           coalesce(rate > 0.5, false) AS host_rejected
    FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT rules_failed AND NOT host_rejected AS kept, measured.host, n_lines, rules_failed, host_docs,
       rate AS host_failure_rate, host_rejected
FROM measured JOIN judged ON measured.host IS NOT DISTINCT FROM judged.host
"""
