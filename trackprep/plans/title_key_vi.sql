-- Second-pass key of every distinct listed title.
SELECT title,
      trim(regexp_replace(
        regexp_replace(regexp_replace(regexp_replace(
          regexp_replace(lower(title), '\([^)\n]*\)|\[[^\]\n]*\]', '', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
          '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
        '[^a-z0-9àáạảãâầấậẩẫăằắặẳẵèéẹẻẽêềếệểễìíịỉĩòóọỏõôồốộổỗơờớợởỡùúụủũưừứựửữỳýỵỷỹđ]+', ' ', 'g')) AS key
FROM (SELECT DISTINCT title FROM listing_entries WHERE title IS NOT NULL)
