"""The film results stated a second time, in DuckDB's SQL. The tests compare the two."""

FILM_VIEWS = """
WITH valid_ratings AS (
    SELECT *, CASE WHEN rated_at < 4102444800
        THEN year(DATE '1970-01-01' + (rated_at // 86400)::int) ELSE -1 END::int AS rating_year
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rated_at > 0
), clean_ratings AS (
    SELECT * FROM valid_ratings
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
), clean_movies AS (
    SELECT * FROM movies WHERE movie_id IS NOT NULL AND title <> '' AND genres <> ''
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title, genres) = 1
), film_genres AS (
    SELECT DISTINCT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM clean_movies
), film_summary AS (
    SELECT movie_id, count(*) AS votes, count(DISTINCT user_id) AS users, sum(rating) AS rating_sum,
        floor((200 * sum(rating) + count(*)) / (2 * count(*))) / 100 AS rounded_mean,
        min(rating)::double AS lowest, max(rating)::double AS highest,
        stddev_samp(rating) AS deviation
    FROM clean_ratings GROUP BY movie_id
)"""

BEST_RATED_FILMS = f"""{FILM_VIEWS}
SELECT movie_id, title, votes, rounded_mean AS mean_rating, round(lowest, 1) AS min_rating,
    round(highest, 1) AS max_rating, round(deviation, 2) AS stddev_rating
FROM film_summary LEFT JOIN clean_movies USING (movie_id) WHERE votes >= 20
"""

FILM_STATISTICS = f"""{FILM_VIEWS}
SELECT movie_id, title, genres, rounded_mean AS mean_rating, votes, users AS distinct_users,
    votes AS popularity
FROM film_summary LEFT JOIN clean_movies USING (movie_id)
"""

TOP_FILMS_PER_GENRE = f"""{FILM_VIEWS}
SELECT genre, row_number() OVER (
        PARTITION BY genre ORDER BY rounded_mean DESC, votes DESC, movie_id)::int AS genre_rank,
    movie_id, title, rounded_mean AS mean_rating, votes
FROM film_summary JOIN film_genres USING (movie_id) QUALIFY genre_rank <= 5
"""

TOP_WEIGHTED_FILMS_PER_GENRE = f"""{FILM_VIEWS}, weighted AS (
    SELECT *, (rating_sum + 20 * (SELECT sum(rating) / count(*) FROM clean_ratings)) / (votes + 20)
        AS weighted_rating
    FROM film_summary
)
SELECT genre, row_number() OVER (
        PARTITION BY genre ORDER BY weighted_rating DESC, movie_id)::int AS genre_rank,
    movie_id, title, weighted_rating, rating_sum / votes AS mean_rating, votes
FROM weighted JOIN film_genres USING (movie_id) QUALIFY genre_rank <= 5
"""

FILM_VOTE_COUNTS = (
    f"{FILM_VIEWS} SELECT movie_id, votes FROM film_summary ORDER BY votes DESC"
)

RATINGS_CLEANING_AUDIT = f"""{FILM_VIEWS}, faults AS (
    SELECT CASE
        WHEN rating IS NULL OR isnan(rating) OR rating < 0.5 OR rating > 5 THEN 'rating'
        WHEN rated_at IS NULL OR rated_at <= 0 THEN 'time'
        WHEN user_id IS NULL OR movie_id IS NULL THEN 'id' END AS fault
    FROM ratings
), counts AS (
    SELECT count(*) AS raw_rows, count(*) FILTER (fault = 'rating') AS bad_rating,
        count(*) FILTER (fault = 'time') AS bad_time, count(*) FILTER (fault = 'id') AS missing_id,
        count(*) FILTER (fault IS NULL) - (SELECT count(*) FROM clean_ratings) AS duplicate_rows,
        (SELECT count(*) FROM clean_ratings) AS clean_rows
    FROM faults
)
SELECT *, coalesce((20000 * (raw_rows - clean_rows) + raw_rows) // nullif(2 * raw_rows, 0), 0) / 100
    AS removed_pct
FROM counts
"""

RATINGS_NUMERIC_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count,
        count(*) FILTER (v IS NULL) AS null_count,
        count(*) FILTER (NOT isfinite(v)) AS non_finite_count, count(finite) AS value_count,
        avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value,
        min(finite) AS min_value, max(finite) AS max_value
    FROM (SELECT {name}::double AS v, CASE WHEN isfinite(v) THEN v END AS finite FROM ratings)
    """ for name in ("user_id", "movie_id", "rating", "rated_at"))

RATINGS_SKEW_PROFILE = """
WITH counts AS (
    SELECT 'movie_id' AS key_name, movie_id AS key_value, count(*) AS row_count
    FROM ratings GROUP BY ALL
    UNION ALL SELECT 'user_id', user_id, count(*) FROM ratings GROUP BY ALL
)
SELECT key_name,
    row_number() OVER (PARTITION BY key_name ORDER BY row_count DESC, key_value)::int AS key_rank,
    key_value, row_count, count(*) OVER whole AS distinct_keys,
    row_count / sum(row_count) OVER whole AS row_share,
    row_count / avg(row_count) OVER whole AS times_mean
FROM counts WHERE key_value IS NOT NULL
WINDOW whole AS (PARTITION BY key_name) QUALIFY key_rank <= 20
"""

HOT_FILMS = """
SELECT movie_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::bigint AS total_rows
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id QUALIFY 200 * approx_rows >= total_rows
"""

RATINGS_WITH_TITLES = f"""{FILM_VIEWS}
SELECT user_id, movie_id, rating, rated_at, title, genres
FROM clean_ratings LEFT JOIN clean_movies USING (movie_id)
"""

FILM_RATING_DISTRIBUTION = f"""{FILM_VIEWS}
SELECT movie_id, count(*) AS votes, sum(rating) AS rating_sum,
    median(rating::double) AS median_rating,
    count(*) FILTER (ceil(rating) = 1) AS stars_1, count(*) FILTER (ceil(rating) = 2) AS stars_2,
    count(*) FILTER (ceil(rating) = 3) AS stars_3, count(*) FILTER (ceil(rating) = 4) AS stars_4,
    count(*) FILTER (ceil(rating) = 5) AS stars_5
FROM clean_ratings GROUP BY movie_id
"""

FILM_RATING_HISTORY = f"""{FILM_VIEWS}
SELECT movie_id, user_id, rated_at, rating, row_number() OVER so_far AS vote_no,
    avg(rating) OVER so_far AS running_mean,
    rated_at - lag(rated_at) OVER so_far AS seconds_since_previous
FROM clean_ratings WINDOW so_far AS (PARTITION BY movie_id ORDER BY rated_at, user_id)
"""

GENRE_POPULARITY = f"""{FILM_VIEWS}
SELECT genre, count(DISTINCT movie_id) AS films, count(*) AS votes,
    count(DISTINCT user_id) AS distinct_users, avg(rating) AS mean_rating,
    count(*) / (SELECT count(*) FROM clean_ratings) AS vote_share
FROM clean_ratings JOIN film_genres USING (movie_id) GROUP BY genre
"""

GENRE_YEARLY_TREND = f"""{FILM_VIEWS}, years AS (
    SELECT genre, rating_year, count(*) AS votes, avg(rating) AS mean_rating
    FROM clean_ratings JOIN film_genres USING (movie_id) WHERE rating_year > 0 GROUP BY ALL
)
SELECT this.*, this.votes - earlier.votes AS votes_change,
    rank() OVER (PARTITION BY this.rating_year ORDER BY this.votes DESC)::int AS genre_rank
FROM years this LEFT JOIN years earlier
    ON earlier.genre = this.genre AND earlier.rating_year = this.rating_year - 1
"""

EXACT_GENRE_AUDIENCE = f"""{FILM_VIEWS}
SELECT genre, rating_year, count(DISTINCT user_id) AS users
FROM valid_ratings JOIN film_genres USING (movie_id) WHERE rating_year > 0 GROUP BY ALL
"""

RATINGS_BY_RELEASE_DECADE = rf"""{FILM_VIEWS}
SELECT coalesce(try_cast(regexp_extract(title, '\(([0-9]{{3}})[0-9]\) *$', 1) AS int) * 10, -1)
        AS release_decade,
    count(DISTINCT movie_id) AS films,
    count(DISTINCT movie_id) FILTER (rating IS NOT NULL) AS rated_films,
    count(rating) AS votes, avg(rating) AS mean_rating
FROM clean_movies LEFT JOIN clean_ratings USING (movie_id) GROUP BY ALL
"""

USER_RATING_PROFILES = f"""{FILM_VIEWS}, favourites AS (
    SELECT user_id, genre FROM clean_ratings JOIN film_genres USING (movie_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT user_id, count(*) AS votes, avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
    min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at, genre AS favourite_genre
FROM clean_ratings LEFT JOIN favourites USING (user_id) GROUP BY ALL
"""

HIGH_VOTES_OF_2023 = f"""{FILM_VIEWS}
SELECT movie_id, count(*) AS high_votes, avg(rating) AS mean_rating
FROM clean_ratings WHERE rating_year = 2023 AND rating >= 4 GROUP BY movie_id
"""
