-- Each buyer's numeric agent codes with its alphabetic ones. (DuckDB)
WITH agents AS (
    SELECT file_name, line_no,
        split_part(line_text, chr(9), 6) AS code,
        split_part(line_text, chr(9), 10) AS buyer_code
    FROM work_lines
    WHERE folder = 'agent'
)
SELECT digits.file_name, digits.line_no, digits.buyer_code,
    digits.code AS digit_code,
    coalesce(letters.code, '') AS letter_code
FROM agents AS digits
LEFT JOIN agents AS letters
    ON letters.file_name = digits.file_name
    AND letters.buyer_code = nullif(digits.buyer_code, '')
    AND regexp_full_match(letters.code, '[A-Za-z]{2}')
WHERE regexp_full_match(digits.code, '[0-9]{2}')
