import os

import pytest

from cinerank.sources import (load_movies_text, load_ratings_text, load_tags_text, read_table,
                              write_table)


def test_text_loaders(spark, scratch):
    # Made-up catalogue, ratings and tags files in the raw export formats.
    with open(os.path.join(scratch, "movies.csv"), "w", encoding="utf-8") as f:
        f.write("1^ Red Ring (1996)\t^A heist fails.^101 minutes^March 4, 1997^1996^English "
                "^Crime|Drama ^Ann Lee|Bo Chan^Cy Diaz\n")
        f.write("2^Blue \"Gear\"^^^^^^^^\n")
    with open(os.path.join(scratch, "ratings.csv"), "w") as f:
        f.write("7,1,4.5,1262304000\n8,2,0.5,1262304001\n")
    with open(os.path.join(scratch, "tags.csv"), "w") as f:
        f.write("7,1, slow burn ,1262304000\n7,2,\"odd,1262304000\n")
    movies = {r.mid: r for r in load_movies_text(spark, os.path.join(scratch, "movies.csv"))
              .collect()}
    assert movies[1].name == "Red Ring (1996)" and movies[1].language == "English"
    assert movies[1].genres == "Crime|Drama" and movies[1].directors == "Cy Diaz"
    assert movies[2].name == 'Blue "Gear"'
    ratings = load_ratings_text(spark, os.path.join(scratch, "ratings.csv")).collect()
    assert [(r.uid, r.mid, r.score, r.timestamp) for r in ratings] == [
        (7, 1, 4.5, 1262304000), (8, 2, 0.5, 1262304001)]
    tags = {r.mid: r.tag for r in load_tags_text(spark, os.path.join(scratch, "tags.csv"))
            .collect()}
    assert tags == {1: "slow burn", 2: '"odd'}


def test_failfast_on_malformed_ratings(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as f:
        f.write("uid,mid,score,timestamp\n7,1,4.5,1262304000\n")
    with pytest.raises(Exception):
        load_ratings_text(spark, path).collect()
    assert len(load_ratings_text(spark, path, mode="DROPMALFORMED").collect()) == 1


def test_write_and_read_table_round_trip(spark, tiny, scratch):
    ratings = read_table(spark, tiny, "ratings")
    write_table(ratings, os.path.join(scratch, "ratings.parquet"), cluster_by=["mid", "uid"])
    back = read_table(spark, scratch, "ratings")
    assert back.exceptAll(ratings).count() == 0 and ratings.exceptAll(back).count() == 0


def test_short_movie_lines_fail_and_empty_tags_stay(spark, scratch):
    with open(os.path.join(scratch, "movies.csv"), "w") as f:
        f.write("1^Only a name\n")
    with pytest.raises(Exception):
        load_movies_text(spark, os.path.join(scratch, "movies.csv")).collect()
    with open(os.path.join(scratch, "tags.csv"), "w") as f:
        f.write("1,2,,100\n")
    assert load_tags_text(spark, os.path.join(scratch, "tags.csv")).first().tag == ""
