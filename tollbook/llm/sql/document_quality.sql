WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body FROM documents
), parts AS (
    SELECT *, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        regexp_extract_all(body, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM texts
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT row_no, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeated AS (
    FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1
), coverage AS (
    SELECT row_no, count(DISTINCT covered) AS n_covered
    FROM (SELECT row_no, unnest(range(place, place + 8)) AS covered FROM repeated)
    GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(body, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
        length(regexp_replace(body, '[^\p{L}\p{M}]+', '', 'g')) AS n_letters,
        length(regexp_replace(body, '[^\p{Lu}]+', '', 'g')) AS n_capitals,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•] ')]) AS n_bullet_lines,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)$')]) AS n_ellipsis_lines,
        coalesce(n_covered, 0) AS n_repeat_words
    FROM parts LEFT JOIN coverage USING (row_no)
), ledger AS (
    SELECT *, CAST(
        if(n_words < 20, 1, 0)
        + if(100 * n_repeat_words > 30 * n_words, 2, 0)
        + if(10 * n_symbols > n_words, 4, 0)
        + if(2 * n_dup_lines > n_lines, 8, 0)
        + if(2 * n_capitals > n_letters, 16, 0)
        + if(2 * n_letters < word_chars, 32, 0)
        + if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 64, 0)
        + if(10 * n_bullet_lines > 9 * n_lines, 128, 0)
        + if(10 * n_ellipsis_lines > 3 * n_lines, 256, 0)
        + if(n_words > 100000, 512, 0) AS BIGINT) AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    (failed_rules & 3) <> 0 AS base_failed, (failed_rules & 127) = 0 AS kept, failed_rules
FROM ledger
