WITH {parsed_archive}
SELECT left(publish_time, 10) AS dt, id, publish_time, line_text, count(*) OVER (PARTITION BY dt, id) AS merged_lines
FROM usable_lines
QUALIFY row_number() OVER (PARTITION BY dt, id ORDER BY publish_time DESC, file_path DESC, line_no DESC) = 1
