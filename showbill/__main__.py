from showbill.cli import main

main()
