SELECT frame_id,
       CASE WHEN pixels IS NULL THEN 'no_pixels'
            WHEN frame_width <= 0 OR frame_height <= 0 THEN 'bad_size'
            ELSE 'short_pixels' END AS reason
FROM video_frames
WHERE pixels IS NULL OR frame_width <= 0 OR frame_height <= 0
   OR octet_length(pixels) <> frame_width * frame_height * 3
