SELECT
    user_id, movie_id, rating,
    if(('0x' || md5('42|' || user_id || '|' || movie_id)[:8])::BIGINT % 100 < 80, 'train', 'test') AS subset
FROM ratings
