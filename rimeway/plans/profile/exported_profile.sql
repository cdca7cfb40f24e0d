SELECT * FROM profile_2017
