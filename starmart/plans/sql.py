"""Shared SQL fragments for the result statements (DuckDB dialect)."""

from starmart.functions.timeparts import SQL_START_TIME

START_TIME = SQL_START_TIME
UTC_DATE = f"CAST({SQL_START_TIME} AS DATE)"

PLAYS = "SELECT * FROM listen_events WHERE page = 'NextSong'"

# The fact without its generated key, with the matched catalog row's year alongside.
FACT = f"""
SELECT make_timestamp(CAST(trunc(e.ts) AS BIGINT) * 1000) AS start_time, e.user_id, e.level, c.song_id,
       c.artist_id, e.session_id, e.location, e.user_agent, c.year AS catalog_year
FROM listen_events e
JOIN catalog_songs c ON e.song = c.title AND e.artist = c.artist_name
WHERE e.page = 'NextSong'
"""

USERS = """
SELECT DISTINCT user_id, first_name, last_name, gender, level
FROM listen_events WHERE page = 'NextSong'
"""

SONGS = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM catalog_songs"

ARTISTS = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM catalog_songs
"""

TIME = f"""
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT {START_TIME} AS start_time FROM listen_events WHERE page = 'NextSong')
"""
