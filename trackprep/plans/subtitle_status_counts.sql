-- Accepted songs by the state of their Vietnamese subtitles.
WITH vtt AS (
    SELECT left(file_name, length(file_name) - 7) AS Video_ID, TRY(decode(content)) AS text
    FROM media_files WHERE suffix(file_name, '.vi.vtt')
),
vtt_lines AS (
    SELECT Video_ID, text,
      list_filter(
        list_transform(
          list_filter(
            list_transform(string_split_regex(text, '\r\n|\r|\n'),
                           lambda x: regexp_replace(x, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')),
            lambda x: x <> '' AND NOT contains(x, 'WEBVTT') AND NOT contains(x, '-->')
                      AND NOT starts_with(x, 'Kind:') AND NOT starts_with(x, 'Language:')),
          lambda x: regexp_replace(x, '<[^>]+>', '', 'g')),
        lambda x: x <> '') AS l
    FROM vtt
),
subs AS (
    SELECT Video_ID, text IS NOT NULL AS read_ok,
           CASE WHEN text IS NOT NULL THEN array_to_string(list_filter(l, lambda x, i: i = 1 OR x <> l[i - 1]), ' | ') END AS lyrics
    FROM vtt_lines
),
ids AS (
    SELECT DISTINCT replace(s, '.mp3', '') AS Video_ID
    FROM (SELECT regexp_replace(line, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s
          FROM manifest_lines WHERE manifest = 'accepted')
    WHERE s <> ''
)
SELECT CASE WHEN s.Video_ID IS NULL THEN 'no_sub' WHEN NOT s.read_ok THEN 'read_error' WHEN s.lyrics = '' THEN 'empty' ELSE 'has_text' END AS status,
       count(*) AS n
FROM ids LEFT JOIN subs s ON ids.Video_ID = s.Video_ID
GROUP BY 1
