-- Per archive entry: lines by class (header, blank, accepted, rejected) and by raw-line flag.
WITH prepared AS (
  SELECT archive, entry, line_no, line, loaded_at,
         starts_with(line, chr(65279)) AS bom,
         ends_with(line, chr(13)) AS crlf,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS no_cr
  FROM archive_lines),
texts AS (
  SELECT *, CASE WHEN line_no = 1 AND starts_with(no_cr, chr(65279)) THEN substr(no_cr, 2) ELSE no_cr END AS text
  FROM prepared),
split AS (
  SELECT *, regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw_fields FROM texts),
fields AS (
  SELECT *, list_transform(raw_fields, lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                             THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fs
  FROM split),
classified AS (
  SELECT *,
    CASE WHEN text = '' THEN 'blank'
         WHEN fs[1] = 'YEAR' THEN 'header'
         WHEN len(fs) >= 25 AND regexp_matches(trim(fs[1]), '^-?[0-9]+$')
              AND regexp_matches(trim(fs[2]), '^-?[0-9]+$') AND regexp_matches(trim(fs[25]), '^-?[0-9]+$')
           THEN 'accepted'
         ELSE 'rejected' END AS kind
  FROM fields)
SELECT archive, entry, max(loaded_at) AS loaded_at, CAST(count(*) AS BIGINT) AS lines,
       CAST(count_if(kind = 'header') AS BIGINT) AS header_lines,
       CAST(count_if(kind = 'blank') AS BIGINT) AS blank_lines,
       CAST(count_if(kind = 'accepted') AS BIGINT) AS accepted_lines,
       CAST(count_if(kind = 'rejected') AS BIGINT) AS rejected_lines,
       CAST(count_if(bom) AS BIGINT) AS bom_lines,
       CAST(count_if(crlf) AS BIGINT) AS crlf_lines
FROM classified GROUP BY archive, entry
