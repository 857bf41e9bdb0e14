-- Records of exactly eight fields.
SELECT record_id, bin FROM scored_comments WHERE extra IS NULL AND bin IS NOT NULL
