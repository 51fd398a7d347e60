-- The JSON value in the column `text`, or null.
-- DuckDB also accepts NaN, infinities and trailing commas, so these are looked for outside of strings.
CASE WHEN json_valid(text)
    AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
THEN text::JSON END
