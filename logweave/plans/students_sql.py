"""Reference SQL (DuckDB dialect) stating what the student jobs return."""

PARSED_STUDENTS_BASE = """
WITH lines AS (
  SELECT DISTINCT ON (line_id) line_id, file_name, line_no, line FROM student_lines
),
body AS (
  SELECT * FROM lines
  WHERE NOT (line_no = 0 AND replace(lower(line), ' ', '') = 'name,age,gender')
),
cut AS (
  SELECT line_id, file_name,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS t
  FROM body
),
typed AS (
  SELECT line_id, file_name, t[1] AS name,
         CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS INTEGER) END AS age,
         t[3] AS gender, len(t) AS n
  FROM cut
),
parsed AS (
  SELECT *, CASE WHEN n < 3 THEN 'short' WHEN age IS NULL THEN 'bad_age' END AS error FROM typed
),
good AS (SELECT * FROM parsed WHERE error IS NULL)
"""

PARSED_STUDENTS = PARSED_STUDENTS_BASE + """
SELECT line_id, name, age, gender, error FROM parsed
"""

STUDENTS_PER_GENDER = PARSED_STUDENTS_BASE + """
SELECT gender, count(*) AS students, CAST(sum(age) AS BIGINT) AS age_sum, min(age) AS min_age,
       max(age) AS max_age
FROM good GROUP BY gender
"""

DISTINCT_STUDENTS = PARSED_STUDENTS_BASE + """
SELECT name, age, gender, count(DISTINCT line_id) AS lines, count(DISTINCT file_name) AS files
FROM good GROUP BY 1, 2, 3
"""

STUDENT_RECORDS = PARSED_STUDENTS_BASE + """
SELECT line_id, name || ',' || CAST(age AS VARCHAR) || ',' || gender AS record FROM good
"""
