"""Independent DuckDB SQL reference queries for the expected output of the report jobs with the offline models."""

NAMED_FILES = r"""
    SELECT file_path AS pdf_path, company, if(well_named, TRY_CAST(pieces[1] AS BIGINT), NULL) AS year,
           if(well_named, TRY_CAST(pieces[2][2] AS BIGINT), NULL) AS quarter, well_named, content
    FROM (
        SELECT *, regexp_split_to_array(lower(string_split(file_path, '/')[-1][:-5]), '[ _]') AS pieces,
               len(pieces) >= 3 AND regexp_full_match(pieces[1], '[0-9]{4}')
                   AND regexp_full_match(pieces[2], 'q[1-4]') AS well_named
        FROM report_files
        WHERE ends_with(file_path, '.pdf')
    )
    LEFT JOIN report_companies ON code = if(well_named, pieces[-1], NULL)
"""

_FULL_TEXTS = rf"""
    SELECT pdf_path, company, year, quarter,
           if(starts_with(latin, '%PDF-') AND ends_with(latin, '%%EOF' || chr(10)),
              regexp_replace(
                  coalesce(array_to_string(regexp_extract_all(latin, '(?m)^\((.*)\) Tj T\*$', 1), chr(10)), ''),
                  '\\([()\\])', '\1', 'g'),
              NULL) AS whole_text
    FROM (
        SELECT *, array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], '')
                  AS latin
        FROM ({NAMED_FILES})
        WHERE company IS NOT NULL
    )
"""

REPORT_TEXTS = f"""
    SELECT pdf_path, company, year, quarter,
           string_split(whole_text, 'Forward-Looking Statements')[1] AS markdown_text, whole_text IS NULL AS failed
    FROM ({_FULL_TEXTS})
"""

REPORT_INTAKE_SUMMARY = f"""
    SELECT coalesce(array_to_string(string_split(pdf_path, '/')[:-2], '/'), '') AS folder,
           CASE WHEN NOT well_named THEN 'bad_name' WHEN named.company IS NULL THEN 'unknown_code'
                WHEN whole_text IS NULL THEN 'unreadable' WHEN whole_text = '' THEN 'no_text' ELSE 'ok' END AS outcome,
           count(*) AS file_count
    FROM ({NAMED_FILES}) AS named LEFT JOIN ({_FULL_TEXTS}) USING (pdf_path)
    GROUP BY ALL
"""

REPORT_STATEMENTS = rf"""
    SELECT pdf_path, cells[1] AS statement, cells[2] AS time_label,
           TRY_CAST(regexp_replace(cells[4], '[^0-9]', '', 'g') AS BIGINT) * if(cells[4] LIKE '%(%', -1, 1) AS usd,
           TRY_CAST(cells[3] AS BIGINT) AS year, company AS report_company, report_year, quarter AS report_quarter
    FROM (
        SELECT pdf_path, company, year AS report_year, quarter,
               string_split(unnest(string_split(markdown_text, chr(10))), ' | ') AS cells
        FROM ({REPORT_TEXTS})
    )
    WHERE len(cells) = 4 AND cells[1] IN ('Net income', 'Net product sales', 'Net service sales')
      AND regexp_full_match(cells[3], '[0-9]{{4}}') AND regexp_full_match(cells[4], '\$?([0-9,]+|\([0-9,]+\))')
      AND usd IS NOT NULL
"""

NET_INCOME_CHANGES = f"""
    SELECT *, (net_income - lag(net_income) OVER series) / nullif(lag(net_income) OVER series, 0) * 100
              AS income_change
    FROM (
        SELECT report_company, report_year, report_quarter, avg(usd) AS net_income
        FROM ({REPORT_STATEMENTS})
        WHERE statement = 'Net income' AND starts_with(time_label, 'Three Months') AND year = report_year
        GROUP BY ALL
    )
    WINDOW series AS (PARTITION BY report_company ORDER BY report_year, report_quarter)
"""

REPORT_SENTIMENTS = f"""
    SELECT pdf_path, company, year, quarter, whole_text AS markdown_text,
           ['negative', 'neutral', 'positive'][2 + sign(len(string_split(left(whole_text, 20000), 'growth'))
                                                      - len(string_split(left(whole_text, 20000), 'decline')))]
               AS sentiment
    FROM ({_FULL_TEXTS})
    WHERE whole_text IS NOT NULL AND company <> 'Quillomar Devices Inc.'
"""

REPORT_SENTIMENT_COUNTS = f"""
    SELECT sentiment AS investment_sentiment, count(*) AS report_count FROM ({REPORT_SENTIMENTS}) GROUP BY ALL
"""

FIGURE_AND_PLAN_RECORDS = rf"""
    WITH lines AS MATERIALIZED (
        SELECT pdf_path, line, string_split(line, ' | ') AS cells
        FROM (SELECT pdf_path, unnest(string_split(whole_text, chr(10))) AS line FROM ({_FULL_TEXTS}))
        WHERE length(line) <= 2000
    )
    SELECT pdf_path, 'figure' AS schema_name, cells[1] AS statement, cells[2] AS time_label,
           TRY_CAST(cells[3] AS BIGINT) AS year,
           TRY_CAST(regexp_replace(cells[4], '[^0-9]', '', 'g') AS BIGINT) * if(cells[4] LIKE '%(%', -1, 1) AS usd
    FROM lines
    WHERE len(cells) = 4 AND regexp_full_match(cells[3], '[0-9]{{4}}')
      AND (cells[4] = 'n/a' OR regexp_full_match(cells[4], '\$?([0-9,]+|\([0-9,]+\))') AND usd IS NOT NULL)
    UNION ALL BY NAME
    SELECT pdf_path, 'plan' AS schema_name, regexp_extract(line, '^(.*?) (beat|missed) its plan', 1) AS unit,
           regexp_extract(line, ' (beat|missed) its plan', 1) = 'beat' AS beat
    FROM lines WHERE regexp_matches(line, ' (beat|missed) its plan')
"""
