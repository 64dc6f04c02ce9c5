-- uses: stop_frames
SELECT time1, time2, vid, xway, seg, dir, pos FROM stop_frames WHERE is_alert
