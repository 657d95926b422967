SELECT unnest(['movies', 'genres', 'studios', 'imdb', 'rt']) AS table_name
