"""Word lists, sentinels and limits that define the curation rules.

These values decide which videos count as songs and how results are labelled, so they are kept
verbatim and in one place.  Jobs take them as parameters with these defaults.
"""

# Title words of the first discovery pass: a title containing any of them (as a substring of the
# lower-cased title, so "live" also hits "alive") is not a song video.
INITIAL_WORDS = (
    "8d", "beat", "compilation", "concert", "cover", "fanmade", "full album", "instrumental",
    "karaoke", "live", "parody", "playlist", "reaction", "remix", "slowed", "sped", "stage",
    "teaser", "trailer",
)

# Title words checked on downloaded audio before language detection.
AUDIO_WORDS = (
    "beat", "instrumental", "karaoke", "reaction", "teaser", "trailer", "behind the scenes", "bts",
    "choreography", "dance", "diary", "kham pha", "making of", "tap tap", "vlog",
)

# Title words of the supplement pass: the audio words plus these.
SUPPLEMENT_WORDS = AUDIO_WORDS + (
    "1 giờ", "1 hour", "compilation", "cover", "fanmade", "full album", "live", "loosed", "mashup",
    "parody", "playlist", "remix", "reverb", "slowed",
)

# Whole words dropped from titles before keying them.
TITLE_STOP_WORDS = ("official", "mv", "lyric", "lyrics", "video", "hd", "4k", "audio")

# The 67 lower-case Vietnamese letters outside a-z that the second-pass title key keeps.
VIETNAMESE_LETTERS = (
    "àáạảãâầấậẩẫăằắặẳẵèéẹẻẽêềếệểễìíịỉĩòóọỏõôồốộổỗơờớợởỡùúụủũưừứựửữỳýỵỷỹđ"
)

# Catalogue lyric sentinels: no subtitle file, and a subtitle file that is not valid UTF-8.
NO_SUBTITLES = "Không có lời bài hát (Sub)"
UNREADABLE_SUBTITLES = "Lỗi đọc Lyrics"

# Auto-caption markers that make subtitle lyrics noise (compared lower-cased).
AUTO_CAPTION_MARKERS = ("[âm nhạc]", "[nhạc nền]")

WATCH_URL_PREFIX = "https://www.vidhost.example/watch?v="

# Candidate gate defaults: inclusive duration bounds in seconds and the view floor.
MIN_DURATION = 150.0
MAX_DURATION = 360.0
MIN_VIEWS = 30000

# Per-source entry limits applied before the gate, by listing kind.
FIRST_PASS_LIMITS = {"channel": 1000, "artist_search": 200}
SUPPLEMENT_LIMITS = {"topic_search": 50}

LINK_TARGET = 20000
MIN_KEY_CHARS = 3
MIN_LYRIC_WORDS = 50
MAX_NOTE_SIGNS = 3
GOOD_LYRIC_CHARS = 100
CHUNK_ROWS = 500
FEATURE_BATCH = 5
TRANSLATE_PIECE_CHARS = 4500
FEATURE_COLUMNS = ("valence", "energy", "danceability", "tempo", "acousticness")
