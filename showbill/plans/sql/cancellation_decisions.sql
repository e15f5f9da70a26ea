SELECT seq, gigid, outcome FROM cancelling
