"""Classification of short posts as emergency reports, using word and character TF-IDF."""
