SELECT DISTINCT * FROM claim_feed
