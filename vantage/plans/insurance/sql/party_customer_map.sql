WITH {staged} SELECT customerid, party_id, party_src_val, typ FROM pcm
