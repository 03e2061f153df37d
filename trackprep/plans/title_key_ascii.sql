-- First-pass key of every distinct listed title.  RE2 has no look-behind, so the stop-word
-- deletion keeps its delimiters and runs three times to reach stop words that follow each other.
SELECT title, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(title), '\([^)\n]*\)', '', 'g'), '\[[^\]\n]*\]', '', 'g'), '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}_])(official|lyrics|lyric|video|audio|mv|hd|4k)([^\p{L}\p{N}_]|$)', '\1\3', 'g'), '\p{Nd}{4}', '', 'g'), '[^a-z0-9]+', ' ', 'g')) AS key
FROM (SELECT DISTINCT title FROM listing_entries WHERE title IS NOT NULL)
