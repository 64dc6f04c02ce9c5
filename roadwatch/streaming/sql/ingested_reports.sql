-- uses: feed_ingest
SELECT time_s, vid, spd, xway, lane, dir, seg, pos FROM feed_ingest
