"""DuckDB restatements of the food jobs whose results SQL can state.

Each constant computes over views named after the input tables (image_files,
manifest_lines, class_list) and returns the same columns, in the same order,
as the job of the same name in ``kiln.plans.food``.  Jobs that need decoded
pixels have no restatement here; their tests check invariants instead.
"""

STRIP = r"regexp_replace({col}, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')"

CURRENT_FILES = """
cur AS (
  SELECT file_id, path, length, modified_at,
         string_split(path, '/')[-2] AS class_name, string_split(path, '/')[-1] AS file_name
  FROM (SELECT *, row_number() OVER (PARTITION BY path
                                     ORDER BY modified_at DESC, listed_at DESC, file_id DESC) AS rn
        FROM image_files)
  WHERE rn = 1)"""

ENTRIES = f"""
stripped AS (SELECT listed_in, line_no, {STRIP.format(col='line')} AS s FROM manifest_lines),
entries AS (
  SELECT listed_in, line_no, split_part(s, '/', 1) AS class_name, split_part(s, '/', 2) || '.jpg' AS file_name
  FROM stripped WHERE length(s) - length(replace(s, '/', '')) = 1)"""

DICTIONARY = f"""
dict AS (SELECT {STRIP.format(col='line')} AS class_name, max(line_no)::INTEGER AS class_ix
         FROM class_list GROUP BY 1)"""

FLAGS = """
listed AS (SELECT class_name, file_name, bool_or(listed_in = 'train') AS in_tr, bool_or(listed_in = 'test') AS in_te
           FROM entries GROUP BY class_name, file_name),
flagged AS (
  SELECT cur.*, coalesce(in_tr, false) AS in_tr, coalesce(in_te, false) AS in_te
  FROM cur LEFT JOIN listed USING (class_name, file_name))"""

CLASS_DICTIONARY = f"WITH {DICTIONARY} SELECT class_name, class_ix FROM dict"

SORTED_CLASS_DICTIONARY = f"""WITH {DICTIONARY}
SELECT (row_number() OVER (ORDER BY class_name))::INTEGER AS rank, class_name, class_ix FROM dict"""

MANIFEST_PARSE = f"WITH {ENTRIES} SELECT listed_in, line_no, class_name, file_name FROM entries"

MANIFEST_GROUPED = f"""WITH {ENTRIES}
SELECT listed_in, class_name, list(file_name ORDER BY line_no) AS file_names, count(*) AS n_lines
FROM entries GROUP BY listed_in, class_name"""

CLASS_FILE_LISTING = f"WITH {CURRENT_FILES} SELECT file_id, path, class_name, file_name, length, modified_at FROM cur"

MANIFEST_SPLIT = f"""WITH {CURRENT_FILES}, {ENTRIES}, {FLAGS}
SELECT file_id, 'train' AS split, path, class_name, file_name, NOT in_tr AND NOT in_te AS unlisted
FROM flagged WHERE NOT in_te
UNION ALL
SELECT file_id, 'test' AS split, path, class_name, file_name, NOT in_tr AND NOT in_te AS unlisted
FROM flagged WHERE NOT in_tr"""

MANIFEST_LEAK_REPORT = f"""WITH {CURRENT_FILES}, {ENTRIES},
listed AS (SELECT class_name, file_name, bool_or(listed_in = 'train') AS in_tr, bool_or(listed_in = 'test') AS in_te
           FROM (SELECT DISTINCT listed_in, class_name, file_name FROM entries) GROUP BY class_name, file_name),
joined AS (
  SELECT coalesce(cur.class_name, listed.class_name) AS class_name, cur.file_id IS NOT NULL AS has_file,
         coalesce(in_tr, false) AS tr, coalesce(in_te, false) AS te
  FROM cur FULL OUTER JOIN listed ON cur.class_name = listed.class_name AND cur.file_name = listed.file_name)
SELECT class_name,
       count(*) FILTER (WHERE has_file) AS n_files,
       count(*) FILTER (WHERE has_file AND tr AND NOT te) AS n_train_only,
       count(*) FILTER (WHERE has_file AND te AND NOT tr) AS n_test_only,
       count(*) FILTER (WHERE has_file AND tr AND te) AS n_both,
       count(*) FILTER (WHERE has_file AND NOT tr AND NOT te) AS n_neither,
       count(*) FILTER (WHERE NOT has_file AND tr) AS n_missing_train,
       count(*) FILTER (WHERE NOT has_file AND te) AS n_missing_test
FROM joined GROUP BY class_name"""

ATTACH_CLASS_INDEX = f"""WITH {CURRENT_FILES}, {DICTIONARY}
SELECT file_id, path, class_name, class_ix FROM cur JOIN dict USING (class_name)"""

ONE_HOT_LABELS = f"""WITH {CURRENT_FILES}, {DICTIONARY}
SELECT file_id, class_ix,
       list_transform(range(101), lambda i: CASE WHEN i = class_ix THEN 1.0 ELSE 0.0 END)::FLOAT[] AS one_hot
FROM cur JOIN dict USING (class_name)"""

FOOD_SPLIT_REPORTS = f"""WITH {CURRENT_FILES}, {ENTRIES}, {FLAGS},
files AS (SELECT 'file' AS source, file_id AS item_id, path AS text,
                 CASE WHEN coalesce(class_name, '') IN ('', '.', '..') OR coalesce(file_name, '') IN ('', '.', '..') THEN 'rejected'
                      WHEN NOT in_tr AND NOT in_te THEN 'leaked' WHEN in_tr AND in_te THEN 'dropped' END AS category FROM flagged)
SELECT source, item_id, category, text FROM files WHERE category IS NOT NULL
UNION ALL
SELECT listed_in, line_no, 'malformed', line FROM manifest_lines JOIN stripped USING (listed_in, line_no)
WHERE length(s) - length(replace(s, '/', '')) <> 1"""


# A run's cut is the last weight copy of its last epoch that every shard reported.
FOOD_RUN_DATA_CHANGES = """WITH expected AS (SELECT run_id, count(DISTINCT shard) AS n FROM replica_weights GROUP BY run_id),
whole AS (SELECT run_id, epoch, max(written_at) AS cut FROM replica_weights JOIN expected USING (run_id)
          GROUP BY run_id, epoch, n HAVING count(DISTINCT shard) = n),
cuts AS (SELECT run_id, cut FROM whole QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC) = 1),
events AS (SELECT DISTINCT file_id, path, modified_at, listed_at FROM image_files),
now AS (SELECT path, file_id FROM events
        QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, listed_at DESC, file_id DESC) = 1),
old AS (SELECT run_id, path, file_id FROM events JOIN cuts ON listed_at <= cut
        QUALIFY row_number() OVER (PARTITION BY run_id, path ORDER BY modified_at DESC, listed_at DESC, file_id DESC) = 1),
both_times AS (SELECT run_id, path, now.file_id FROM now CROSS JOIN cuts)
SELECT run_id, path, CASE WHEN old.file_id IS NULL THEN 'added' ELSE 'replaced' END AS change,
       both_times.file_id, old.file_id AS old_file_id
FROM both_times LEFT JOIN old USING (run_id, path) WHERE old.file_id IS DISTINCT FROM both_times.file_id"""
